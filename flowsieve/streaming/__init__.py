"""Structured Streaming queries and idempotent sinks."""
