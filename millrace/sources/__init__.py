"""Readers and writers at the edges: plant tables, topics and the lake."""
