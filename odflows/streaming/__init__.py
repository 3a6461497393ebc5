"""Streaming and incremental ingest that always agree with a batch recomputation."""
