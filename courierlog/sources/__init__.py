"""Readers and writers: Parquet tables, uploaded CSV text, staging and summary sinks."""
