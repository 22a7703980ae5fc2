"""Continuous versions of the status and shot jobs on Structured Streaming."""
