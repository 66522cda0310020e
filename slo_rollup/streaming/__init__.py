"""Structured Streaming forms of the rollup, the breach alerts and the landing loader."""
