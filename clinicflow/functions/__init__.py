"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column`` so that the work stays inside the JVM
and whole-stage code generation; the one exception is ``hashing.canonical_hashes``,
an Arrow-batched helper that reproduces a Python JSON encoder byte for byte.
"""
