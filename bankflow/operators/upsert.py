"""Keyed upsert of DataFrames (replace matching keys, insert new ones, keep the rest)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``target`` with the same keys; other target rows stay.

    ``updates`` must already hold one row per key.  Applying the same updates
    twice gives the same result.
    """
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))
