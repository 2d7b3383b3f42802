"""Structured Streaming jobs over the log read as a stream of files."""
