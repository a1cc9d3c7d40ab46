"""Structured Streaming jobs: sources, stateful aggregates and idempotent sinks."""
