"""Structured Streaming jobs over wallet transactions arriving in load order."""
