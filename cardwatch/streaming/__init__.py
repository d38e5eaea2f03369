"""Structured Streaming jobs over transactions files landing in a folder."""
