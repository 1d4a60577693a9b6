"""Structured Streaming jobs that preprocess and monitor incoming records."""
