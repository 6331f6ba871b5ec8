"""Structured Streaming versions of the ingest jobs: exactly-once through checkpoints."""
