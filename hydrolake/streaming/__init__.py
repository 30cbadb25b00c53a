"""Structured Streaming jobs that update the lakehouse layers and live monitoring tables."""
