"""Structured Streaming jobs: incremental counts, clean ingest, exactly-once
file output and sinks, each resumable from its checkpoint."""
