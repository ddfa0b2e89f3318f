"""Structured Streaming jobs that update the lake incrementally as files arrive."""
