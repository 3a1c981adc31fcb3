"""Structured Streaming jobs that load the warehouse from incoming files."""
