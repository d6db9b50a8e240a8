"""Continuous versions of the cleaning and reporting jobs (Structured Streaming).

Feeds are read as unbounded streams of appended files. Rows may arrive in any
order and arbitrarily late and every row counts, so no watermark drops data:
exact deduplication keeps its keys in the state store (use the RocksDB
provider at scale, set before a query first starts). Sinks are file sinks or
idempotent per-batch writes, and progress lives in a checkpoint folder, so a
restart after a stop neither loses nor repeats rows.
"""
