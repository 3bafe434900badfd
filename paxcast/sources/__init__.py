"""Readers and writers: Parquet tables, booking datasets, text CSV, keyed table store."""
