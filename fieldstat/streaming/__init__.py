"""Structured Streaming jobs: arriving bronze files to keyed, restartable results."""
