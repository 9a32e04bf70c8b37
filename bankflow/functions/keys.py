"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(natural_key: Column) -> Column:
    """First 15 hex digits of the SHA-256 of the key's UTF-8 bytes, as a bigint (0 <= sk < 2**60).

    Depends on nothing but the key, so it is the same in every run, at every
    data size and on every executor, and needs no shuffle to assign.
    """
    return F.conv(F.substring(F.sha2(natural_key, 256), 1, 15), 16, 10).cast("long")
