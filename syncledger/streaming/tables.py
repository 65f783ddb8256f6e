"""Idempotent writes into tables that streaming jobs keep current.

Rows are rebalanced by their partition before they are written, so that a partition gets few
files, and a large one is still written by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from syncledger.session import materialize


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; None when there is none yet (or it holds no files)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table with ``schema`` when nothing was written."""
    table = read_if_exists(spark, path)
    return table if table is not None else spark.createDataFrame([], schema)


def touched_partitions(rows: DataFrame, path: str, partition_col: str) -> DataFrame | None:
    """The stored rows of ``path`` in the partitions that ``rows`` touches, or None.

    A micro-batch touches a handful of partition values (days, buckets); they are read on
    the driver and become a partition filter, so only those folders are listed and read.
    """
    existing = read_if_exists(rows.sparkSession, path)
    if existing is None:
        return None
    values = [r[0] for r in rows.select(partition_col).distinct().collect()]
    wanted = F.col(partition_col).isin([v for v in values if v is not None])
    return existing.where(wanted | F.col(partition_col).isNull() if None in values else wanted)


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` stand in no row of ``others``; NULL equals NULL."""
    taken = others.select(*[F.col(k).alias(f"_taken_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_taken_{k}")) for k in keys]
    return rows.join(taken, reduce(and_, same), "left_anti")


def upsert_partitions(rows: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Replace the rows of ``keys`` found in ``rows`` and keep the others.

    ``rows`` holds the complete new rows of every key it names, so writing the same rows
    twice gives the same table (a retried micro-batch is harmless). Only the partitions
    that ``rows`` touches are read and rewritten; the merged partitions are checkpointed
    first, since they are read from the table they replace.
    """
    spark = rows.sparkSession
    existing = touched_partitions(rows, path, partition_col)
    merged = rows
    if existing is not None:
        kept = without_keys(existing, rows, keys)
        merged = kept.unionByName(rows.select(*existing.columns))
        merged = materialize(merged)
    (
        merged.hint("rebalance", F.col(partition_col)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def append_new(rows: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Append the rows whose keys the table does not hold yet.

    Keys already stored are dropped, so a retried micro-batch or a redelivered row adds
    nothing. Only the partitions the new rows fall in are read for the check.
    """
    fresh = rows.dropDuplicates(list(keys))
    existing = touched_partitions(rows, path, partition_col)
    if existing is not None:
        fresh = without_keys(fresh, existing, [partition_col, *keys])
    fresh.hint("rebalance", F.col(partition_col)).write.mode("append").partitionBy(partition_col).parquet(path)
