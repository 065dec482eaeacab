"""Whole-run plans: lazy table sets, stored stage jobs and the full load."""
