"""Structured Streaming entries: records and request bodies ingested as they arrive,
running member totals and hourly failure counts, all restartable from a checkpoint."""
