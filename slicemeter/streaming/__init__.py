"""Structured Streaming jobs that close windows as the watermark advances."""
