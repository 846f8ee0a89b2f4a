"""Structured Streaming jobs over captured watch logs."""
