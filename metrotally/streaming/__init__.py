"""Structured Streaming jobs: ridership lines arriving in micro-batches.

Every job keeps its progress in a checkpoint folder, so it can be stopped
after any batch and restarted without losing or doubling a line.
"""
