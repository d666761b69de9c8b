"""Restartable Structured Streaming jobs that persist their results in versioned tables."""
