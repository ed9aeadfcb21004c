"""Structured Streaming jobs and their topic and directory sources and sinks."""
