"""Exact deduplication by sorting content.

The texts are range-partitioned by splitters that Spark samples from them, and sorted (on
disk where memory runs out), so that equal texts become neighbours; comparing neighbours in
full finds the groups. Splitters hold only the start and the hash of a text, since they
pass through the driver. A text with so many copies that they outweigh half an average
partition is spread over several runs, whose results are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.llm.frames import identified_texts, shuffle_partitions
from syncledger.session import materialize

START = 16


def heavy_texts(texts: DataFrame) -> DataFrame:
    """Hashes of texts whose copies outweigh half an average partition, with the number of runs to spread them over.

    There are at most twice as many as shuffle partitions, so the table can be broadcast.
    """
    size = F.octet_length("text").cast("long") + 16
    limit = (texts.agg(F.sum(size)).first()[0] or 0) // (2 * shuffle_partitions(texts)) + 1
    return (
        texts.groupBy(F.xxhash64("text").alias("heavy_hash")).agg(F.sum(size).alias("bytes"))
        .where(F.col("bytes") > limit)
        .select("heavy_hash", F.ceil(F.col("bytes") / limit).alias("runs"))
    )


def group_copies(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise=None,
    keep: str = "smallest",
) -> DataFrame:
    """One row per document, telling which document of its group of equal texts stays.

    ``normalise`` turns the text column into the compared text (default: unchanged).
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A NULL text counts as
    empty. Of equal texts the row with the ``keep`` (``smallest`` or ``largest``) id stays;
    a NULL id stays only if its group has no other, and of rows repeated with the same id
    exactly one is ``kept``. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    texts = identified_texts(documents, id_column, text_column)
    if normalise is not None:
        texts = texts.withColumn("text", normalise(F.col("text")))
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")))

    placed = texts.join(F.broadcast(heavy_texts(texts)), F.xxhash64("text") == F.col("heavy_hash"), "left").select(
        "doc_id", "text", F.substring("text", 1, START).alias("start"), F.xxhash64("text").alias("hash"),
        F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("runs")), F.lit(-1)).alias("run"),
    )
    copies = Window.partitionBy("start", "hash", "text", "run")
    order = F.asc_nulls_last("doc_id") if keep == "smallest" else F.desc_nulls_last("doc_id")
    runs = materialize(
        placed.repartitionByRange("start", "hash", "run").select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            (F.col("run") >= 0).alias("spread"),
            best("doc_id").over(copies).alias("run_keep"),
            F.count(F.lit(1)).over(copies).alias("run_size"),
            (F.row_number().over(copies.orderBy(order)) == 1).alias("first_of_run"),
        )
    )
    merged = runs.where("spread").groupBy(F.col("text_sha256").alias("spread_sha256")).agg(
        best("run_keep").alias("spread_keep"), F.count(F.lit(1)).alias("spread_size")
    )
    keep_id = F.when(F.col("spread"), F.col("spread_keep")).otherwise(F.col("run_keep"))
    in_first_run = ~F.col("spread") | F.col("doc_id").eqNullSafe(F.col("spread_keep"))
    return runs.join(F.broadcast(merged), F.col("text_sha256") == F.col("spread_sha256"), "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(F.col("spread"), F.col("spread_size")).otherwise(F.col("run_size")).alias("group_size"),
        (F.col("first_of_run") & in_first_run).alias("kept"),
        "text_sha256",
    )
