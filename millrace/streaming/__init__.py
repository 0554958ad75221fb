"""Structured Streaming jobs: raw topic -> clean topic -> lake, and stateful monitors."""
