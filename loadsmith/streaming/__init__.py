"""Structured Streaming versions of the feed ingest, the target upsert and the enrichment."""
