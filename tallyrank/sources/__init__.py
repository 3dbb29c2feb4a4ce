"""Readers and writers: Parquet tables, delivered text files, tab-separated counts, stored tables."""
