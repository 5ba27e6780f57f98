"""Jobs that chain operators and persist their tables, models and metadata records in a run directory."""
