"""Structured Streaming jobs: restartable incremental loads over files as they land."""
