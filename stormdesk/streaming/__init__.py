"""Structured Streaming jobs: micro-batches merged into versioned state tables."""
