"""Structured Streaming jobs: message ingest into bronze, bronze to silver, latest-position state."""
