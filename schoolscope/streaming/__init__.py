"""Structured Streaming jobs: staged-file ingest and incremental scoring, staging and counts."""
