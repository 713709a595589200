"""Structured Streaming jobs that incrementally update tables as log data arrives."""
