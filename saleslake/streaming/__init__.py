"""Structured Streaming loads and monitors over a landing folder of raw files."""
