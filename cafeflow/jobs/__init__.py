"""Batch jobs that write tables: feed ingest and merge, reference loads, nightly reports."""
