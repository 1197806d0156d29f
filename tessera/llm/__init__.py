"""Operators of a training-data pipeline: text corpora in, decisions, tokens and shards out."""
