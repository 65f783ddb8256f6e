"""Sync failures linked to their transactions while the events arrive.

Transactions and failures are two sides of a stream-stream join with a time bound, so the state
holds only what can still be linked. A link is stored when both sides are there. Failures, and events that came
too late to be linked, are stored beside the links; which failures stay without one is a
question for the reader (``failure_links``), since a transaction may still come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncledger.operators.extract import link_records
from syncledger.streaming.accounts import STATE_STORE, start
from syncledger.streaming.events import event_entries
from syncledger.streaming.tables import read_or_empty

LINKS = "error_event_id string, transaction_event_id string, user_id string, request_id string, error_time timestamp"
ARRIVALS = (
    "event_id string, late boolean, has_error boolean, has_transaction boolean, user_id string, request_id string, error_time timestamp"
)
BOUND_SECONDS = 600
LATENESS_SECONDS = 86_400


def is_late(lateness: int):
    """The event arrived more than ``lateness`` seconds after its own time."""
    return F.unix_micros("ingest_time") - F.unix_micros("time") > lateness * 1_000_000


def maintain_links(
    events: DataFrame, folder: str, checkpoints: str, bound: int = BOUND_SECONDS, lateness: int = LATENESS_SECONDS, once: bool = True
) -> list[StreamingQuery]:
    """Store links of failures and transactions of one user and request at most ``bound`` seconds apart.

    ``events`` are delivered log events in order of arrival; repeated deliveries count once. Two queries
    write to ``folder``: one the links, one what arrived. Each batch has its own folder there, so that a batch
    written again after a restart adds nothing.
    """
    for name, value in STATE_STORE.items():
        events.sparkSession.conf.set(name, value)
    entries = event_entries(events)
    # an event within the lateness is never older than this watermark, whatever came before it
    timely = entries.where(~is_late(lateness)).withWatermark("time", f"{lateness + bound} seconds").dropDuplicates(["event_id", "time"])

    def side(kind: str, prefix: str) -> DataFrame:
        rows = link_records(timely, "exact", kind, keep=("event_id",))
        return rows.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("request_id", "user_id", "time", "event_id")])

    apart = F.expr(f"error_time BETWEEN transaction_time - INTERVAL {bound} SECONDS AND transaction_time + INTERVAL {bound} SECONDS")
    same = (F.col("error_request_id") == F.col("transaction_request_id")) & (F.col("error_user_id") == F.col("transaction_user_id"))
    links = side("s", "error").join(side("t", "transaction"), same & apart).select(
        "error_event_id", "transaction_event_id", F.col("error_user_id").alias("user_id"), F.col("error_request_id").alias("request_id"), "error_time"
    )

    def store(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")

        return write

    def arrivals(batch: DataFrame, batch_id: int) -> None:
        records = link_records(batch, "exact", "ts", keep=("event_id", "ingest_time"))
        error = F.col("kind") == "s"
        found = records.groupBy("event_id").agg(
            F.bool_or(is_late(lateness)).alias("late"), F.bool_or(error).alias("has_error"), F.bool_or(~error).alias("has_transaction"),
            *[F.max(F.when(error, F.col(c))).alias(name) for c, name in (("user_id", "user_id"), ("request_id", "request_id"), ("time", "error_time"))],
        )
        store("arrivals")(found.where("late OR has_error"), batch_id)

    return [
        start(links.writeStream.outputMode("append").foreachBatch(store("links")), f"{checkpoints}/links", once),
        start(entries.writeStream.foreachBatch(arrivals), f"{checkpoints}/arrivals", once),
    ]


def failure_links(spark: SparkSession, folder: str) -> DataFrame:
    """All links so far, the failures without one (``unmatched``), and the events that came too late (``late``)."""
    links = read_or_empty(spark, f"{folder}/links", LINKS).drop("batch")
    arrivals = read_or_empty(spark, f"{folder}/arrivals", ARRIVALS).dropDuplicates(["event_id"])
    nothing = F.lit(None).cast("string")
    unmatched = arrivals.where("NOT late").join(links.select(F.col("error_event_id").alias("event_id")), "event_id", "left_anti")
    columns = ["kind", "error_event_id", "transaction_event_id", "user_id", "request_id", "error_time"]
    late = arrivals.where("late").select(
        F.lit("late").alias("kind"), F.when(F.col("has_error"), F.col("event_id")).alias("error_event_id"),
        F.when(F.col("has_transaction"), F.col("event_id")).alias("transaction_event_id"),
        nothing.alias("user_id"), nothing.alias("request_id"), F.lit(None).cast("timestamp").alias("error_time"),
    )
    return links.withColumn("kind", F.lit("link")).select(columns).unionByName(unmatched.select(
        F.lit("unmatched").alias("kind"), F.col("event_id").alias("error_event_id"), nothing.alias("transaction_event_id"), "user_id", "request_id", "error_time"
    )).unionByName(late)
