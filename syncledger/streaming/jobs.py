"""Streaming jobs over delivered log events.

The event stream is first ingested into an entries table without repeats (``ingest_events``).
Reports then read that table as a stream of its own: each has its checkpoint, so a stop
and restart at any point neither loses nor repeats events, and events that arrive days
late still count (no watermark drops them).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncledger.functions.columns import month_label
from syncledger.operators.extract import is_error, link_records
from syncledger.session import materialize
from syncledger.streaming.events import EVENT_ENTRY_COLUMNS, EVENTS, event_entries
from syncledger.streaming.tables import append_new, read_or_empty, touched_partitions, upsert_partitions

ENTRY_TABLE = (
    "time timestamp, category string, req_id string, ver string, secondary_time timestamp, "
    "secondary_req_id string, level string, message string, source_file string, entry_index int, "
    "event_id string, ingest_time timestamp, log_group string, day date"
)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_events(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """Log events as a stream from the Parquet files under ``path``, oldest files first.

    A stream reads folders; a pattern that matches a single file or a folder of part files
    (``.../log_events.parque[t]``) reads both forms of a table.
    """
    return spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_entry_stream(spark: SparkSession, table: str, files_per_batch: int = 100) -> DataFrame:
    """The ingested entries table as a stream of newly written rows."""
    return spark.readStream.schema(ENTRY_TABLE).option("maxFilesPerTrigger", files_per_batch).parquet(table)


def ingest_events(events: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append parsed events to the entries table at ``table``, each event id once.

    Each micro-batch drops event ids it repeats and those already stored (looked up only in
    the days the batch touches), so redelivered events are kept once however late.
    """
    parsed = event_entries(events).withColumn("day", F.to_date("time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(materialize(batch), table, ["event_id"], "day")

    return _run(parsed.writeStream.foreachBatch(write), checkpoint, once)


def maintain_aggregate(
    entries: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``table`` equal to ``aggregate(entries so far)`` using a stateful streaming
    aggregation; the whole (small) result replaces the table on every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return _run(aggregate(entries).writeStream.outputMode("complete").foreachBatch(write), checkpoint, once)


def monthly_error_counts(entries: DataFrame) -> DataFrame:
    """Error entries counted per UTC month."""
    return entries.where(is_error()).groupBy(month_label(F.col("time")).alias("month")).agg(
        F.count(F.lit(1)).alias("error_count")
    )


def late_event_counts(entries: DataFrame, lag_seconds: int = 300) -> DataFrame:
    """Events per log group and UTC day, late ones (beyond ``lag_seconds``) and the largest delay."""
    delay = (F.unix_micros("ingest_time") - F.unix_micros("time")) / F.lit(1_000_000.0)
    return entries.groupBy("log_group", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > lag_seconds, F.lit(1))).alias("late_events"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def maintain_sync_error_windows(
    entries: DataFrame, records_table: str, table: str, checkpoint: str, minutes: int = 10, once: bool = True
) -> StreamingQuery:
    """Keep a table of sync errors per (ten-minute window, user), updated in place.

    Each micro-batch adds its sync errors to ``records_table`` (partitioned by day, each event
    once) and counts the days that it touched anew from there, so no state builds up over time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        errors = materialize(
            link_records(batch, "exact", "s", keep=("event_id",)).select("event_id", "user_id", "time", F.to_date("time").alias("day"))
        )
        append_new(errors, records_table, ["event_id"], "day")
        stored = touched_partitions(errors, records_table, "day")
        if stored is None:  # no sync error yet
            return
        counts = stored.groupBy("day", F.window("time", f"{minutes} minutes").alias("w"), "user_id").agg(
            F.count(F.lit(1)).alias("sync_errors")
        )
        counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id", "sync_errors", "day")
        upsert_partitions(counts, table, ["window_start", "user_id"], "day")

    return _run(entries.writeStream.foreachBatch(write), checkpoint, once)


def windows_report(spark: SparkSession, table: str) -> DataFrame:
    """Sync errors and distinct users per window, from the per-(window, user) table."""
    rows = read_or_empty(
        spark, table, "window_start timestamp, window_end timestamp, user_id string, sync_errors bigint, day date"
    )
    return rows.groupBy("window_start", "window_end").agg(
        F.sum("sync_errors").cast("long").alias("sync_errors"), F.count(F.lit(1)).alias("users")
    )


LATE_EVENTS = "log_group string, day date, events bigint, late_events bigint, max_delay_seconds double"


def entries_report(spark: SparkSession, table: str) -> DataFrame:
    """The ingested entries table with the columns of an event entry."""
    return spark.read.parquet(table).select(*EVENT_ENTRY_COLUMNS)
