"""Reports that follow users and requests through time: histories, overdraft episodes, open
mismatches, latency, loss pivots and one merged history of all log sources.

All read the ``exact`` tables. Rows stand in entry order: time (NULL last), file, position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import month_label, order_key, or_zero
from syncledger.operators.numbering import number_rows
from syncledger.operators.ordered import running, time_segments
from syncledger.plans.reports import UNKNOWN
from syncledger.session import materialize

HISTORY_COLUMNS = (
    "user_id", "seq", "kind", "source_file", "entry_index", "time", "request_id", "transaction_id", "currency", "amount",
    "balance", "payment_balance", "failed", "overdraft", "failures_so_far", "overdraft_since",
)


def with_failure(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """``transactions`` with ``failed``: whether their request and user have a sync error."""
    keys = sync_errors.where(F.col("request_id").isNotNull()).select(
        F.col("request_id").alias("failed_request"), F.col("user_id").alias("failed_user")
    ).distinct()
    same = (F.col("request_id") == F.col("failed_request")) & (F.col("user_id") == F.col("failed_user"))
    return transactions.join(keys, same, "left").withColumn("failed", F.col("failed_user").isNotNull()).drop(*keys.columns)


def affected_user_histories(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """All transactions and sync failures of every user with a failure, numbered in order.

    Each row tells whether it failed, the failures so far, and since when the user had been
    overdrawn. Of an entry that is both, the transaction comes first.
    """
    shared = ["source_file", "entry_index", "time", "request_id", "user_id", "payment_balance"]
    affected = sync_errors.select(F.col("user_id").alias("affected")).distinct()
    nothing = F.lit(None)
    bought = with_failure(transactions, sync_errors).join(affected, F.col("user_id") == F.col("affected"), "left_semi").select(
        *shared, F.lit("transaction").alias("kind"), "transaction_id", "currency", "amount", F.col("new_balance").alias("balance"), "failed"
    )
    failures = sync_errors.select(
        *shared, F.lit("sync_error").alias("kind"), nothing.cast("string").alias("transaction_id"), nothing.cast("string").alias("currency"),
        nothing.cast("decimal(20,6)").alias("amount"), F.col("subscription_balance").alias("balance"), F.lit(True).alias("failed"),
    )
    is_failure = F.col("kind") == "sync_error"
    overdrawn = F.coalesce(F.col("balance") < 0, F.lit(False)) | F.coalesce(F.col("payment_balance") < 0, F.lit(False))
    rows = bought.unionByName(failures).withColumn("overdraft", overdrawn)
    order = F.struct(order_key(), is_failure)
    scanned = running(rows, ["user_id"], order, time_segments(), {
        "seq": ("count", None),
        "failures_so_far": ("sum", is_failure.cast("long")),
        "first_overdraft": ("min", F.when(F.col("overdraft"), F.struct(order.alias("at"), F.col("time")))),
    })
    return scanned.withColumn("overdraft_since", F.col("first_overdraft.time")).select(*HISTORY_COLUMNS)


def overdraft_episodes(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Unbroken runs of negative balances per user and currency, with the sync failures before them.

    A run is named by the number of non-negative balances before it; the next such balance ends it.
    """
    keys = ["user_id", "currency"]
    rows = transactions.where(F.col("user_id").isNotNull() & F.col("new_balance").isNotNull()).select(
        "user_id", F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"), "new_balance", "time", "source_file", "entry_index"
    )
    negative = F.col("new_balance") < 0
    scanned = running(rows, keys, order_key(), time_segments(), {"fine": ("sum", (~negative).cast("long"))})
    first = F.min(F.when(negative, F.struct(order_key().alias("at"), "time", "source_file", "entry_index")))
    runs = scanned.groupBy(*keys, F.when(negative, F.col("fine")).otherwise(F.col("fine") - 1).alias("run")).agg(
        first.alias("first"),
        F.max(F.when(~negative, F.col("time"))).alias("end_time"),
        F.count(F.when(negative, F.lit(1))).alias("transactions"),
        F.min("new_balance").alias("lowest_balance"),
    ).where("transactions > 0").select(*keys, "run", "first.time", "first.source_file", "first.entry_index", "end_time", "transactions", "lowest_balance")
    numbered = running(runs, keys, F.col("run"), {"_seg_run": F.floor(F.col("run") / 10_000)}, {"episode": ("count", None)})

    failures = sync_errors.select("user_id", "time", "source_file", "entry_index", F.lit(True).alias("is_failure"))
    met = numbered.withColumn("is_failure", F.lit(False)).unionByName(failures, allowMissingColumns=True)
    before = running(met, ["user_id"], F.struct(order_key(), "is_failure"), time_segments(), {
        "failures_before": ("sum", F.col("is_failure").cast("long")),
        "last_failure": ("last", F.when(F.col("is_failure"), F.struct("time"))),
    })
    return before.where(~F.col("is_failure")).select(
        *keys, "episode", F.col("time").alias("start_time"), "end_time", "transactions", "lowest_balance", "failures_before",
        F.col("last_failure.time").alias("last_failure_time"),
    )


def open_balance_mismatches(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Users with sync failures that no later transaction with equal balances has settled."""
    settled = (
        with_failure(transactions, sync_errors).where(~F.col("failed") & (F.col("payment_balance") == F.col("new_balance")))
        .groupBy(F.col("user_id").alias("settled_user")).agg(F.max(order_key()).alias("settled_at"))
    )
    last = F.max_by(F.struct("time", "subscription_balance", "payment_balance"), "at")
    return (
        sync_errors.withColumn("at", order_key()).join(settled, F.col("user_id") == F.col("settled_user"), "left")
        .where(F.col("settled_at").isNull() | (F.col("at") >= F.col("settled_at")))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("failures"), F.min_by("time", "at").alias("open_since"), last.alias("last"))
        .select(
            "user_id", "failures", "open_since", F.col("last.time").alias("last_failure_time"), "last.subscription_balance", "last.payment_balance",
            (F.col("last.subscription_balance") - F.col("last.payment_balance")).cast("decimal(21,6)").alias("difference"),
        )
    )


def loss_pivot(failed: DataFrame) -> DataFrame:
    """Failed transactions, users and losses for every combination of month, currency and action, with all subtotals.

    ``failed`` is ``failed_with_time``. A column that is totalled over is NULL.
    """
    known = lambda column: F.coalesce(column, F.lit(UNKNOWN))
    loss = lambda kind: or_zero(F.sum(F.when(F.col("type") == kind, F.col("amount")))).cast("decimal(30,6)")
    return (
        failed.select(
            known(month_label(F.col("time"))).alias("month"), known(F.col("currency")).alias("currency"), known(F.col("action")).alias("action"),
            "user_id", "type", "amount",
        )
        .cube("month", "currency", "action")
        .agg(
            F.count(F.lit(1)).alias("failed"), F.count_distinct("user_id").alias("users"),
            loss("DEBIT").alias("debit_loss"), loss("CREDIT").alias("credit_loss"),
        )
    )


def request_durations(entries: DataFrame) -> DataFrame:
    """``request_id, duration_ms``: the longest duration that each request's REPORT entries state.

    The word after the request id is read as a header field, so the number starts the message.
    """
    stated = F.regexp_extract("message", r"^:\s*(\d+(?:\.\d+)?) ms", 1).try_cast("decimal(20,6)")
    return (
        entries.where((F.col("category") == "REPORT") & (F.col("secondary_req_id") == "Duration") & F.col("req_id").isNotNull())
        .groupBy(F.col("req_id").alias("request_id")).agg(F.max(stated).alias("duration_ms")).where("duration_ms IS NOT NULL")
    )


def request_latency_report(entries: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Requests by duration, with their sync errors and how often requests of their decile fail.

    Ranks come from a distributed sort; requests of equal duration share the first one's rank.
    """
    errors = sync_errors.groupBy(F.col("request_id").alias("failed_request")).agg(F.count(F.lit(1)).alias("n_errors"))
    requests = request_durations(entries).join(errors, F.col("request_id") == F.col("failed_request"), "left").select(
        "request_id", "duration_ms", F.coalesce("n_errors", F.lit(0)).cast("long").alias("sync_errors")
    )
    ranked = materialize(number_rows(requests, [F.col("duration_ms"), F.col("request_id")], "rank"))
    total = ranked.count()
    faster = ranked.groupBy(F.col("duration_ms").alias("duration")).agg((F.min("rank") - 1).alias("faster"))
    placed = ranked.join(faster, F.col("duration_ms") == F.col("duration")).withColumn(
        "decile", (F.floor(10 * F.col("faster") / F.lit(max(total, 1))) + 1).cast("int")
    )
    rates = placed.groupBy(F.col("decile").alias("of")).agg(F.avg((F.col("sync_errors") > 0).cast("double")).alias("failure_rate"))
    return placed.join(F.broadcast(rates), F.col("decile") == F.col("of")).select(
        "request_id", "duration_ms", "sync_errors", "decile", "failure_rate"
    )


MERGED_ON = ("time", "category", "req_id", "ver", "secondary_time", "secondary_req_id", "level", "message")


def merge_entries(*sources: DataFrame) -> DataFrame:
    """Entries of several sources, each once, with the number of ``copies`` merged into it.

    White space at the end of a message does not count: exported entries end with a blank line.
    """
    message: Column = F.regexp_replace("message", r"[ \t\r\n]+\z", "")
    aligned = [source.select(*MERGED_ON[:-1], message.alias("message")) for source in sources]
    return reduce(DataFrame.unionByName, aligned).groupBy(*MERGED_ON).agg(F.count(F.lit(1)).alias("copies"))


def balance_sync_by_day(records: DataFrame) -> DataFrame:
    """The corrected balance-sync report split by the UTC day of the transactions.

    ``records`` are tagged transactions (``t``) and sync errors (``s``), linked as in the whole report.
    """
    errors = records.where("kind = 's' AND request_id IS NOT NULL").groupBy(
        F.col("request_id").alias("failed_request"), F.col("user_id").alias("failed_user")
    ).agg(F.min("time").alias("error_time"))
    linked = F.col("failed_user").isNotNull()
    loss = lambda kind: or_zero(F.sum(F.when(linked & (F.col("type") == kind), F.col("amount")))).cast("decimal(30,6)")
    return (
        records.where("kind = 't' AND user_id IS NOT NULL")
        .join(errors, (F.col("request_id") == F.col("failed_request")) & (F.col("user_id") == F.col("failed_user")), "left")
        .groupBy(F.to_date("time").alias("day"), "user_id", F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"), F.count(F.when(linked, F.lit(1))).alias("total_error_transactions"),
            loss("DEBIT").alias("total_debit_loss"), loss("CREDIT").alias("total_credit_loss"), F.min("error_time").alias("first_error_time"),
        )
        .where("total_error_transactions > 0")
    )
