"""Structured Streaming jobs over streams of text lines."""
