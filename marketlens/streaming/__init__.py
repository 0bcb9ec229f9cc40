"""Structured Streaming jobs: incremental ingest, link discovery, windows and upserts."""
