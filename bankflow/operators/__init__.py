"""Generic DataFrame operators: deduplication, keys, ranking, upserts and data-quality rules."""
