"""Structured Streaming jobs over the arriving invoice feed."""
