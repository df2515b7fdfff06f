"""Structured Streaming jobs over sold lines."""
