"""DataFrame → DataFrame operators: ingest, reports, ranking, windows, checks."""
