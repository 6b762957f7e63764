"""Structured Streaming jobs driven by the request log."""
