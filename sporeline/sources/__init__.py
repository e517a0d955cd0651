"""Readers and writers: Parquet tables, CSV uploads, JSON bodies, sinks."""
