"""Structured Streaming jobs: exactly-once ingest and running aggregates over arriving trips."""
