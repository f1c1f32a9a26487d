"""Structured Streaming jobs: file sources, micro-batch sinks and restartable state."""
