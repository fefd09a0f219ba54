"""Structured Streaming jobs: exactly-once request ingest, stream scoring, the stateful
rate limit and per-minute log windows."""
