"""Preparing text for training language models: filtering, deduplication, tokens, archives and shards."""
