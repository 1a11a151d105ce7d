"""Structured Streaming jobs: file ingestion, the fraud rules and the history merge."""
