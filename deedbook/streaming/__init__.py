"""Streaming and incremental batch processing of extracts and sale notices."""
