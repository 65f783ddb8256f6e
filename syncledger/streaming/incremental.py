"""Incremental ingest of newly written log objects.

Each run parses only the objects that no finished run took and writes their entries into a
folder of its own under ``entries``; a line per object in ``manifest`` then marks the run as
finished. A run that stops part way leaves its number free, so the next one replaces what it
wrote: nothing is lost and nothing repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.operators.entries import parse_entries
from syncledger.plans.logset import spread
from syncledger.schemas import ENTRIES, ENTRY_COLUMNS
from syncledger.session import materialize
from syncledger.sources.log_objects import SUFFIX, readable
from syncledger.streaming.tables import read_or_empty

MANIFEST = "source_file string, modified_at timestamp, run bigint"


def ingest_new_objects(objects: DataFrame, base: str, modified_until=None) -> int:
    """Add the entries of objects not yet ingested, modified at or before ``modified_until``
    (all when None), to the tables under ``base``.

    ``objects`` has source_file, text and modified_at. Returns how many objects the run took.
    """
    spark = objects.sparkSession
    done = read_or_empty(spark, f"{base}/manifest", MANIFEST)
    names = objects.where(F.col("source_file").endswith(SUFFIX) & readable()).select("source_file", "modified_at")
    if modified_until is not None:
        names = names.where(F.col("modified_at") <= F.lit(modified_until))
    names = materialize(names.join(done.select("source_file"), "source_file", "left_anti"))
    taken = names.count()
    if taken:
        run = (done.agg(F.max("run")).first()[0] or 0) + 1
        texts = objects.select("source_file", "text").join(names.select("source_file"), "source_file", "left_semi")
        parse_entries(spread(texts)).write.mode("overwrite").parquet(f"{base}/entries/run={run}")
        names.withColumn("run", F.lit(run).cast("long")).write.mode("append").parquet(f"{base}/manifest")
    return taken


def ingested_entries(spark: SparkSession, base: str) -> DataFrame:
    """The entries of all finished runs under ``base``."""
    runs = read_or_empty(spark, f"{base}/manifest", MANIFEST).select("run").distinct()
    entries = read_or_empty(spark, f"{base}/entries", f"{ENTRIES}, run bigint")
    return entries.join(F.broadcast(runs), "run", "left_semi").select(*ENTRY_COLUMNS)


def stream_log_folder(
    spark: SparkSession,
    root: str,
    table: str,
    checkpoint: str,
    glob: str = "*.gz",
    files_per_batch: int = 100,
    once: bool = True,
):
    """Keep an entries table current with the gzipped log objects written under ``root``.

    Spark's file stream source picks up new objects, oldest first, and records the ones it
    has read in the checkpoint; each micro-batch parses its objects and appends their
    entries, each (source_file, entry_index) once, into a table partitioned by day. Returns
    the streaming query.
    """
    from syncledger.streaming.tables import append_new

    objects = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(root, wholetext=True)
        .select(F.try_url_decode(F.col("_metadata.file_path")).alias("source_file"), F.col("value").alias("text"))
        .where(readable())
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = parse_entries(batch).withColumn("day", F.to_date("time"))
        append_new(entries, table, ["source_file", "entry_index"], "day")

    writer = objects.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
