"""Structured Streaming jobs over arriving transaction loads."""
