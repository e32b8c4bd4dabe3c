"""Preparing text corpora for training language models: filtering, near-copy removal, mixing,
sharding, token encoding and archive formats."""
