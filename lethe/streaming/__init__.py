"""Structured Streaming versions of the daily ingest, feed validation, engagement windows,
audit roll-up and erasure of arriving requests."""
