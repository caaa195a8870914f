"""Structured Streaming jobs: feed ingest and bounded-state counters."""
