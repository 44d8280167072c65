"""Structured Streaming jobs that incrementally update features, rates and scores as source files arrive."""
