"""Structured Streaming jobs that keep tables current as pages, files and rows arrive."""
