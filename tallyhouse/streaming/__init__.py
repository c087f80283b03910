"""Structured Streaming jobs that update store tables as input arrives."""
