"""Structured Streaming jobs: inputs read as streams, outputs written exactly once."""
