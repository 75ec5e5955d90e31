"""Structured Streaming jobs over landing folders of responses and prints."""
