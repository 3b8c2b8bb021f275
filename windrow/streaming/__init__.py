"""Structured Streaming jobs that update tables incrementally as files arrive.

These jobs must not drop late data, so their state cannot be expired by a watermark. They store it
in Parquet tables instead, where it can exceed executor capacity, and pre-aggregate each batch
before shuffling. Writes are idempotent per batch ID, giving exactly-once results across restarts.
"""
