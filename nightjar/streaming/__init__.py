"""Structured Streaming versions of the nightly counters and the feed ingest."""
