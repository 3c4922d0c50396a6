"""Structured Streaming jobs over the flight message topic."""
