"""Structured Streaming runners and sinks: snapshots, per-batch appends, upserts, topics and search indexes."""
