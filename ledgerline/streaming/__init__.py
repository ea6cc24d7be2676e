"""Structured Streaming jobs: checkpointed ingest and maintained results."""
