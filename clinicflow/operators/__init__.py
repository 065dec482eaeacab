"""Table-level operators: Bronze, Silver, quality, OMOP-style, Gold and reports."""
