"""Structured Streaming forms of the jobs: watermarked windows, keyed state processors and
restart-safe sinks."""
