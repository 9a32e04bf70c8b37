"""Keeping account balances and recent transactions current from a directory of JSON-lines files."""
