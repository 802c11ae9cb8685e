"""Structured Streaming jobs over the ticket feed."""
