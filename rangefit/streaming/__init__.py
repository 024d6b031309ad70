"""Structured Streaming jobs over add-batch files as they land."""
