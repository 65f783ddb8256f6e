"""Checks on what a run read and parsed: coverage, quarantines, duplicates, request summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.patterns import HEADER, SYNC_ERROR_EXACT
from syncledger.operators.entries import entry_chunks
from syncledger.operators.extract import is_error, transaction_fields
from syncledger.operators.numbering import number_rows
from syncledger.schemas import ENTRY_COLUMNS


def entry_count(entries: DataFrame) -> DataFrame:
    """One row: the number of parsed entries."""
    return entries.agg(F.count(F.lit(1)).alias("entries"))


def entries_per_file(objects: DataFrame) -> DataFrame:
    """Per log object (``source_file, text``): entries, entries with a time, and the first and
    last time (0 and NULL for an object without entries). Each object is counted within its row."""
    starts = F.transform(entry_chunks(F.col("text")), lambda chunk: F.regexp_extract(chunk, HEADER, 1).try_cast("timestamp"))
    timed = F.filter("times", lambda t: t.isNotNull())
    return objects.select("source_file", starts.alias("times")).select(
        "source_file",
        F.coalesce(F.size("times"), F.lit(0)).cast("long").alias("entries"),
        F.coalesce(F.size(timed), F.lit(0)).cast("long").alias("timed_entries"),
        F.array_min(timed).alias("first_time"),
        F.array_max(timed).alias("last_time"),
    )


def sorted_entries(entries: DataFrame) -> DataFrame:
    """All entries by time (NULL last), file and position, with their 1-based position ``seq``."""
    order = [F.asc_nulls_last("time"), F.asc("source_file"), F.asc("entry_index")]
    return number_rows(entries, order, "seq").select(*ENTRY_COLUMNS, "seq")


def quarantine_unparsed_entries(flagged_entries: DataFrame) -> DataFrame:
    """Entries without a valid time: ``no_header`` when the entry does not start with a
    timestamp (text before a file's first entry), ``bad_time`` when the timestamp is invalid.

    ``flagged_entries`` is ``parse_entries(..., header_flag=True)``.
    """
    return flagged_entries.where(F.col("time").isNull()).select(
        "source_file",
        "entry_index",
        F.when(F.col("header_matched"), F.lit("bad_time")).otherwise(F.lit("no_header")).alias("reason"),
        "message",
    )


SHAPE_WORDS = ("INIT_START", "START", "END", "REPORT")


def entry_shape() -> F.Column:
    """The line shape of an entry: no_header, INIT_START, START, END, REPORT, metric, application, other."""
    return (
        F.when(F.col("time").isNull() & F.col("category").isNull(), F.lit("no_header"))
        .when(F.col("category").isin(*SHAPE_WORDS), F.col("category"))
        .when(F.col("category").startswith("{"), F.lit("metric"))
        .when(F.col("level").isNotNull(), F.lit("application"))
        .otherwise(F.lit("other"))
    )


def entry_shapes(entries: DataFrame) -> DataFrame:
    """Entries per line shape, to check parsing coverage."""
    return entries.groupBy(entry_shape().alias("shape")).agg(F.count(F.lit(1)).alias("entries"))


def level_counts(entries: DataFrame) -> DataFrame:
    """Entries per normalised level (upper case, '' when missing), and how many are errors."""
    return entries.groupBy(F.upper(F.coalesce("level", F.lit(""))).alias("level_norm")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(is_error(), F.lit(1))).alias("errors"),
    )


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Transaction ids logged in two or more rows, with their files and time range."""
    return (
        transactions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("source_file").alias("files"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .where(F.col("occurrences") >= 2)
    )


def transaction_checks() -> dict[str, F.Column]:
    """Check name -> condition under which a transaction fails it (NULL counts as passing)."""
    t, old, new, amount = F.col("type"), F.col("old_balance"), F.col("new_balance"), F.col("amount")
    complete = old.isNotNull() & new.isNotNull() & amount.isNotNull()
    return {
        "missing_user": F.col("user_id").isNull(),
        "missing_amount": amount.isNull(),
        "missing_currency": F.col("currency").isNull(),
        "missing_type": t.isNull(),
        "unknown_type": t.isNotNull() & ~t.isin("DEBIT", "CREDIT"),
        "balance_mismatch": complete & (
            ((t == "DEBIT") & (new != old - amount)) | ((t == "CREDIT") & (new != old + amount))
        ),
    }


def validate_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction and failed check: the quarantine of incomplete or inconsistent rows."""
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in transaction_checks().items()])
    )
    return transactions.select(
        "source_file", "entry_index", F.explode(failed).alias("reason"), "transaction_id", "user_id"
    )


def request_of_entry() -> F.Column:
    """An entry's request: ``req_id`` on START, END and REPORT lines, else ``secondary_req_id``."""
    return F.when(F.col("category").isin("START", "END", "REPORT"), F.col("req_id")).otherwise(
        F.col("secondary_req_id")
    )


def request_summary(entries: DataFrame) -> DataFrame:
    """Per request: time range, entries, transactions, errors and sync errors (exact rules).

    Whether an entry is a transaction, error or sync error is decided on the entry itself,
    so one aggregation over the entries does it, with no join.
    """
    error = is_error()
    is_tx = F.col("message").rlike(transaction_fields("exact")["transaction_id"])
    is_sync = error & F.col("message").rlike(SYNC_ERROR_EXACT)
    return (
        entries.select("time", request_of_entry().alias("request_id"), is_tx.alias("tx"), error.alias("err"),
                       is_sync.alias("sync"))
        .where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("tx"), F.lit(1))).alias("transactions"),
            F.count(F.when(F.col("err"), F.lit(1))).alias("errors"),
            F.count(F.when(F.col("sync"), F.lit(1))).alias("sync_errors"),
        )
    )
