"""Structured Streaming loads and statistics over arriving page files."""
