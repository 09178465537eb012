"""Slow, single-process reference implementations of the jobs, built on standard library parsers, for verifying results."""
