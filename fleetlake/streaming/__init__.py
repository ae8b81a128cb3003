"""Continuous versions of the lake jobs on Structured Streaming."""
