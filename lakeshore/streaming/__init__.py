"""Structured Streaming jobs over the keyed purchase topic."""
