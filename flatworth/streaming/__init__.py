"""Structured Streaming jobs whose stored results do not depend on batch sizes, arrival order or restarts."""
