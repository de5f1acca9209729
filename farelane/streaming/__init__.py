"""Structured Streaming jobs over folders where monthly files arrive."""
