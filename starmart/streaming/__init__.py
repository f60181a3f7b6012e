"""Continuous jobs over arriving sales lines, written with Structured Streaming."""
