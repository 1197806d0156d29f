"""Structured Streaming jobs: feed ingest, post de-duplication, trending windows, live prices."""
