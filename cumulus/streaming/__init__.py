"""Structured Streaming versions of ingest, report refresh, registration and delivery (file sources, foreachBatch)."""
