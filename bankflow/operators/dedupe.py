"""Keeping one row per key.

The survivor is chosen by an aggregate over a struct (``max`` or ``min``), not by
a window: struct comparison is field by field with nulls lowest, and the
aggregate combines map-side, so a hot key (one account or one id carrying a
large share of all rows) is reduced before the shuffle instead of being sorted
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WIN = "__winner"


def _pick(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str], agg, counts: bool) -> DataFrame:
    names = list(dict.fromkeys([*order, *payload]))
    aggs = [agg(F.struct(*[F.col(c) for c in names])).alias(_WIN)]
    if counts:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    picked = df.groupBy(key).agg(*aggs)
    cols = [F.col(f"{_WIN}.{c}").alias(c) for c in names if c != key]
    return picked.select(key, *cols, *(["copies"] if counts else []))


def keep_greatest(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str] = (), counts: bool = False) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are greatest, compared in turn (nulls lowest).

    Returns ``key``, the order columns and the ``payload`` columns of the chosen
    row, and with ``counts`` the number of rows of the key as ``copies``.
    """
    return _pick(df, key, order, payload, F.max, counts)


def keep_least(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str] = (), counts: bool = False) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are least, compared in turn (nulls lowest).

    To sort a column's nulls last, order by a ``col IS NULL`` column ahead of it.
    """
    return _pick(df, key, order, payload, F.min, counts)
