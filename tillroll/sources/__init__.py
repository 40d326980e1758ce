"""Readers and writers: parquet tables, landed text files, CSV, the feed stream."""
