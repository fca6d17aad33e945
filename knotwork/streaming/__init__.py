"""Structured Streaming jobs over dump files and edit feeds."""
