"""Structured Streaming jobs: live window counts, upload ingest, order status upserts and summaries."""
