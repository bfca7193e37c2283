"""Structured Streaming jobs that keep exactly-once semantics across restarts and never drop late data."""
