"""Readers and writers: Parquet tables, CSV exports, JSON article files and published tables."""
