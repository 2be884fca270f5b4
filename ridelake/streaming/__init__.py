"""Structured Streaming jobs over arriving usage releases and lookup requests."""
