"""Structured Streaming jobs and the stores they publish to."""
