"""Structured Streaming jobs over the sales register."""
