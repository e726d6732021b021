"""Structured Streaming components that retain late records and avoid duplicates after a restart."""
