"""Structured Streaming jobs, sinks and the helpers that run them."""
