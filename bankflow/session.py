"""Session helpers: time zone, the shared checkpoint folder and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All feed times are UTC; render and parse timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds within the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


#: The folders made by :func:`stored` in the innermost :func:`temporary_tables` block, if there is one.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that :func:`stored` writes within the block when the block is done.

    No DataFrame that reads them may be used afterwards.  If the block fails, they stay.
    """
    outer = _temporary.set(made := [])
    try:
        yield
    finally:
        _temporary.reset(outer)
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for cut lineage and job state.

    The session names it in ``spark.checkpoint.dir``.  Where that is unset, the
    checkpoints go below the warehouse folder, which every executor can reach too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's state."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def packing(fmt: str) -> dict[str, str]:
    """Write options that keep the files of a large table small."""
    return {"compression": "zstd"} if fmt == "parquet" else {}


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Use it where several later steps read the same rows: they then scan only the
    columns they need, and a lost executor costs a file read instead of a rerun.
    The shuffle files behind the rows go as soon as the table is written.
    """
    path = scratch_path(spark, name)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.options(**packing("parquet")).parquet(path)
    if (made := _temporary.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)
