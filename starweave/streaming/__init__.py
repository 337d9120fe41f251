"""Structured Streaming jobs that keep published tables current as feed files arrive."""
