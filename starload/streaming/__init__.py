"""Structured Streaming jobs that ingest, clean and load daily files as they land."""
