"""Structured Streaming jobs over arriving crash reports."""
