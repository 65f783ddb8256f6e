"""Streaming jobs run to completion over a folder of log tables.

Each ``run_*`` function streams the ``log_events`` table under ``root`` through the
ingest job and, where asked, a report job, each with its own checkpoint in a fresh folder
under the session's shared folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncledger.schemas import ERRORS_OVER_TIME
from syncledger.session import run_dir, use_utc
from syncledger.streaming import accounts, jobs, links, outages
from syncledger.streaming.tables import read_or_empty


def ingest_folder(spark: SparkSession, root: str) -> str:
    """Ingest ``<root>/log_events.parquet`` into a new entries table; returns its folder."""
    use_utc(spark)
    base = run_dir(spark, "events")
    events = jobs.read_events(spark, f"{root.rstrip('/')}/log_events.parque[t]")
    jobs.ingest_events(events, f"{base}/entries", f"{base}/checkpoints/ingest").awaitTermination()
    return base


def run_ingest_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the delivered events into an entries table, each event id once."""
    base = ingest_folder(spark, root)
    return read_or_empty(spark, f"{base}/entries", jobs.ENTRY_TABLE).select(*jobs.EVENT_ENTRY_COLUMNS)


def _aggregate(spark: SparkSession, root: str, name: str, aggregate, schema: str) -> DataFrame:
    base = ingest_folder(spark, root)
    stream = jobs.read_entry_stream(spark, f"{base}/entries")
    jobs.maintain_aggregate(stream, aggregate, f"{base}/{name}", f"{base}/checkpoints/{name}").awaitTermination()
    return read_or_empty(spark, f"{base}/{name}", schema)


def run_stream_errors_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Monthly error counts kept current from the event stream."""
    return _aggregate(spark, root, "errors_over_time", jobs.monthly_error_counts, ERRORS_OVER_TIME).orderBy("month")


def run_stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Events per log group and day, and how many arrived more than five minutes late."""
    return _aggregate(spark, root, "late_events", jobs.late_event_counts, jobs.LATE_EVENTS)


def run_stream_sync_error_windows(spark: SparkSession, root: str) -> DataFrame:
    """Sync errors and distinct users per ten-minute window, kept current from the stream."""
    base = ingest_folder(spark, root)
    stream = jobs.read_entry_stream(spark, f"{base}/entries")
    table = f"{base}/sync_error_windows"
    jobs.maintain_sync_error_windows(
        stream, f"{base}/sync_errors", table, f"{base}/checkpoints/windows"
    ).awaitTermination()
    return jobs.windows_report(spark, table)


def _balance_changes(spark: SparkSession, root: str) -> str:
    """Stream the events into a new table of changes to the balance-sync report; returns its folder."""
    base = ingest_folder(spark, root)
    stream = jobs.read_entry_stream(spark, f"{base}/entries")
    accounts.maintain_balance_sync(stream, f"{base}/balance_changes", f"{base}/checkpoints/balance").awaitTermination()
    return f"{base}/balance_changes"


def run_stream_balance_sync(spark: SparkSession, root: str) -> DataFrame:
    """The corrected balance-sync report kept current from the event stream."""
    return accounts.balance_sync_report(spark, _balance_changes(spark, root)).select(
        "user_id", "total_transactions", "currency", "total_error_transactions", "total_debit_loss", "total_credit_loss", "first_error_time"
    )


def run_stream_balance_sync_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The corrected balance-sync report per day; late events correct the days they belong to."""
    return accounts.balance_sync_report(spark, _balance_changes(spark, root), by_day=True)


def run_stream_transaction_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The latest logged version of every transaction id, kept current from the stream."""
    base = ingest_folder(spark, root)
    stream = jobs.read_entry_stream(spark, f"{base}/entries")
    accounts.maintain_transactions(stream, f"{base}/transaction_versions", f"{base}/checkpoints/transactions").awaitTermination()
    return accounts.latest_transactions(spark, f"{base}/transaction_versions")


def run_stream_failure_links(spark: SparkSession, root: str) -> DataFrame:
    """Sync failures with their transactions, failures that no transaction explains, and events too late to tell."""
    use_utc(spark)
    base = run_dir(spark, "links")
    events = jobs.read_events(spark, f"{root.rstrip('/')}/log_events.parque[t]")
    for query in links.maintain_links(events, base, f"{base}/checkpoints"):
        query.awaitTermination()
    return links.failure_links(spark, base)


def run_stream_unresolved_failures(spark: SparkSession, root: str) -> DataFrame:
    """Users whose balances stayed out of sync for an hour or more; each alert is logged once."""
    base = ingest_folder(spark, root)
    stream = jobs.read_entry_stream(spark, f"{base}/entries")
    for query in outages.maintain_outages(stream, f"{base}/outages", f"{base}/checkpoints/outages"):
        query.awaitTermination()
    outages.publish_alerts(spark, f"{base}/outages")
    return outages.unresolved_failures(spark, f"{base}/outages")
