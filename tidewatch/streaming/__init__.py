"""Structured Streaming jobs over dump lines landing in raw storage."""
