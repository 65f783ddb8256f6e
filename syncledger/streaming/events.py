"""Delivered log events (one entry per event) to entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import normalise_newlines
from syncledger.operators.entries import header_columns

EVENTS = (
    "event_id string, log_group string, log_stream string, event_time timestamp, "
    "ingest_time timestamp, message string"
)
EVENT_TIME_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
EVENT_ENTRY_COLUMNS = (
    "time", "category", "req_id", "ver", "secondary_time", "secondary_req_id", "level", "message",
    "source_file", "entry_index", "event_id",
)


def event_entries(events: DataFrame) -> DataFrame:
    """Parse each event as one entry whose first line is its time followed by its message.

    ``time`` is the event time; ``source_file`` is ``log_group/log_stream``; ``entry_index``
    is NULL. ``ingest_time`` and ``log_group`` are kept for delivery reports.
    """
    text = F.concat(F.date_format("event_time", EVENT_TIME_TEXT), F.lit(" "), normalise_newlines(F.col("message")))
    header = header_columns(text)
    return events.select(
        F.col("event_time").alias("time"),
        *header[1:],
        F.concat(F.col("log_group"), F.lit("/"), F.col("log_stream")).alias("source_file"),
        F.lit(None).cast("int").alias("entry_index"),
        "event_id",
        "ingest_time",
        "log_group",
    )
