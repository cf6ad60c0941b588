"""Structured Streaming jobs: continuous fact ingest and a daily revenue table."""
