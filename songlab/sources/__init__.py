"""Readers and writers: song files, label files, Parquet tables and shared scratch space."""
