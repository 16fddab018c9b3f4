"""Structured Streaming jobs that keep a store up to date.

These jobs must not drop late rows, so a watermark could never evict their state. State is therefore kept in the
store's tables instead of in executor memory. Each micro-batch is a single idempotent commit, so a restart neither
loses nor duplicates data.
"""
