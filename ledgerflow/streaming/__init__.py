"""Incremental and streaming loads: bounded batches past a cursor, and Structured Streaming."""
