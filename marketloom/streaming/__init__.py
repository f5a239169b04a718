"""Structured Streaming jobs over the landed trade feed."""
