"""bankflow: a medallion (raw -> Silver -> Gold) pipeline for retail-banking feeds on PySpark.

The library turns delivered customer and account CSV extracts and JSON-lines
transaction files into typed, deduplicated Silver tables and a Gold star schema,
applies a configurable data-quality rule set (repair, flag or quarantine),
reports what it changed, and keeps per-account balances and recent transactions
current from a file stream.  Everything is expressed with DataFrame and
Structured Streaming operations so that Catalyst plans the work.
"""

__all__ = ["constants", "session"]
