"""Structured Streaming jobs that process all available data, checkpoint and stop."""
