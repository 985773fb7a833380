"""Readers and writers: Parquet tables, CSV folders, uploaded CSV lines, job storage."""
