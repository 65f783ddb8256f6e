"""Consecutive numbering of rows in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows
are range-partitioned and sorted by Spark, the sorted partitions are checkpointed to the
shared folder (so every later pass sees the same partitions), each partition is counted,
and a tiny table of per-partition offsets (one row per partition) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncledger.session import materialize


def number_rows(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based position column ``name``."""
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_mono", "_offset")
    )
