"""Structured Streaming jobs: incremental twins of the batch layers."""
