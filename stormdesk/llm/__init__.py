"""Operators that prepare text corpora, benchmarks, chats and vectors for model training."""
