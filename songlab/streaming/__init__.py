"""Structured Streaming jobs that incrementally update the catalog tables as files arrive."""
