"""Structured Streaming jobs, sinks and idempotent table merges."""
