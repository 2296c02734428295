"""Structured Streaming jobs: incremental feed ingestion and request scoring."""
