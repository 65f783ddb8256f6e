"""Analyses of balance-sync failures beyond the four reports: overdrafts, timelines, trends.

All read the ``exact`` tables, so negative and fractional balances are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.functions.columns import month_label, or_zero, order_key, py_strip
from syncledger.functions.patterns import SYNC_ERROR_EXACT
from syncledger.operators.extract import records_of
from syncledger.operators.ordered import running, time_segments
from syncledger.session import materialize
from syncledger.plans.reports import UNKNOWN, monthly_counts

# Default overdraft rules: rule name -> SQL predicate over transaction columns.
OVERDRAFT_RULES = {
    "negative_new_balance": "new_balance < 0",
    "negative_payment_balance": "payment_balance < 0",
}


def overdraft_events(transactions: DataFrame, rules: Mapping[str, str] | None = None) -> DataFrame:
    """One row per transaction and overdraft rule it breaks (a NULL predicate does not break it)."""
    rules = dict(OVERDRAFT_RULES if rules is None else rules)
    broken = F.array_compact(
        F.array(*[F.when(F.coalesce(F.expr(p), F.lit(False)), F.lit(name)) for name, p in rules.items()])
    )
    return transactions.select(
        "source_file", "entry_index", F.explode(broken).alias("rule"), "transaction_id", "user_id", "time",
        "new_balance", "payment_balance",
    )


def overdraft_timeline(sync_errors: DataFrame) -> DataFrame:
    """Each user's sync failures in entry order: position, seconds since the previous one, and
    the onset of overdraft (the first time so far with a negative balance)."""
    negative = (F.col("subscription_balance") < 0) | (F.col("payment_balance") < 0)
    scanned = running(
        sync_errors,
        ["user_id"],
        order_key(),
        time_segments(),
        {
            "seq": ("count", None),
            "_previous_time": ("previous", F.col("time")),
            "onset_time": ("min", F.when(negative, F.col("time"))),
        },
    )
    gap = (F.unix_micros("time") - F.unix_micros("_previous_time")) / F.lit(1_000_000.0)
    return scanned.select(
        "user_id", F.col("seq").cast("long"), "source_file", "entry_index", "time", "subscription_balance",
        "payment_balance", gap.cast("double").alias("seconds_since_previous"), "onset_time",
    )


def first_sync_error_per_key(sync_errors: DataFrame) -> DataFrame:
    """For each (request_id, user_id) with a request, its sync error with the least entry order."""
    first = F.min_by(F.struct("time", "subscription_balance", "payment_balance"), order_key())
    return (
        sync_errors.where(F.col("request_id").isNotNull())
        .groupBy("request_id", "user_id")
        .agg(first.alias("f"))
        .select("request_id", "user_id", F.col("f.time").alias("error_time"),
                F.col("f.subscription_balance").alias("subscription_balance"),
                F.col("f.payment_balance").alias("payment_balance"))
    )


FAILED_COLUMNS = (
    "source_file", "entry_index", "transaction_id", "user_id", "request_id", "type", "action", "currency",
    "amount", "error_time", "subscription_balance", "payment_balance", "difference",
)


def failed_with_time(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """``failed_transactions`` plus the transaction's own time."""
    firsts = first_sync_error_per_key(sync_errors)
    tx = transactions.select(
        "source_file", "entry_index", "transaction_id", "user_id", "request_id", "type", "action", "currency",
        "amount", "time",
    )
    return tx.join(firsts, ["request_id", "user_id"]).select(
        *FAILED_COLUMNS[:-1], "time",
        (F.col("subscription_balance") - F.col("payment_balance")).cast("decimal(21,6)").alias("difference"),
    )


def failed_transactions(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Each transaction whose request and user have a sync error, with the first such error
    and the gap between the two balances it reports."""
    return failed_with_time(transactions, sync_errors).select(*FAILED_COLUMNS)


def error_reason(message) -> F.Column:
    """The first line of an error message without one trailing " {", stripped of white space."""
    first = F.substring_index(message, "\n", 1)
    return py_strip(F.regexp_replace(first, r" \{\z", ""))


def errors_by_reason(errors: DataFrame) -> DataFrame:
    """Errors per type (``sync`` when the message is a parsed sync failure, else ``other``) and reason."""
    is_sync = F.col("message").rlike(SYNC_ERROR_EXACT)
    return errors.groupBy(
        F.when(is_sync, F.lit("sync")).otherwise(F.lit("other")).alias("error_type"),
        error_reason(F.col("message")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("errors"))


def error_spikes(errors_by_month: DataFrame, z: float = 2.0) -> DataFrame:
    """Months from the first to the last with errors (missing ones count 0), ranked by count and
    flagged when the population z-score reaches ``z``. The month table is small: one row per month."""
    errors_by_month = materialize(errors_by_month)
    bounds = errors_by_month.agg(
        F.to_date(F.concat(F.min("month"), F.lit("-01"))).alias("lo"),
        F.to_date(F.concat(F.max("month"), F.lit("-01"))).alias("hi"),
    )
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("first_day")
    ).select(F.date_format("first_day", "yyyy-MM").alias("month"))
    filled = months.join(errors_by_month, "month", "left").select(
        "month", F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count")
    )
    everything = Window.partitionBy()
    sd = F.stddev_pop("error_count").over(everything)
    zscore = F.when(sd != 0, (F.col("error_count") - F.avg("error_count").over(everything)) / sd)
    return filled.select(
        "month", "error_count",
        F.dense_rank().over(Window.orderBy(F.desc("error_count"))).cast("int").alias("rank"),
        zscore.cast("double").alias("z_score"),
    ).withColumn("spike", F.coalesce(F.col("z_score") >= z, F.lit(False))).orderBy("month")


def payment_trends(transactions: DataFrame) -> DataFrame:
    """Per user, currency and month: transactions, debits, credits, the closing balance and its
    change from the previous active month. The change is taken over the small monthly table."""
    tx = transactions.where(F.col("user_id").isNotNull() & F.col("time").isNotNull()).withColumn(
        "currency", F.coalesce("currency", F.lit(UNKNOWN))
    )
    monthly = tx.groupBy("user_id", "currency", month_label(F.col("time")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        or_zero(F.sum(F.when(F.col("type") == "DEBIT", F.col("amount")))).cast("decimal(30,6)").alias("debits"),
        or_zero(F.sum(F.when(F.col("type") == "CREDIT", F.col("amount")))).cast("decimal(30,6)").alias("credits"),
        F.max_by("new_balance", order_key()).alias("closing_balance"),
    )
    prev = F.lag("closing_balance").over(Window.partitionBy("user_id", "currency").orderBy("month"))
    return monthly.select(
        "user_id", "currency", "month", "transactions", "debits", "credits", "closing_balance",
        (F.col("closing_balance") - prev).cast("decimal(21,6)").alias("change"),
    )


def transaction_sync_links(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Every (transaction, sync error) pair of the same user and request, NULL requests matching
    each other: the links the parity report counts. The output is the pairs themselves."""
    t = transactions.select(
        F.col("source_file").alias("tx_source_file"), F.col("entry_index").alias("tx_entry_index"),
        "user_id", "request_id",
    ).where(F.col("user_id").isNotNull())
    s = sync_errors.select(
        F.col("source_file").alias("err_source_file"), F.col("entry_index").alias("err_entry_index"),
        F.col("user_id").alias("s_user"), F.col("request_id").alias("s_request"),
    )
    return t.join(
        s, (F.col("user_id") == F.col("s_user")) & F.col("request_id").eqNullSafe(F.col("s_request"))
    ).select("tx_source_file", "tx_entry_index", "err_source_file", "err_entry_index", "user_id", "request_id")


def error_transaction_fanout(errors: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per request with errors (NULL is one request): errors, transactions with an action, and
    their product, the pairs that inflate parity reason counts."""
    return error_transaction_fanout_from_records(records_of(transactions=transactions, errors=errors))


def error_transaction_fanout_from_records(records: DataFrame) -> DataFrame:
    """``error_transaction_fanout`` from tagged records: one aggregation per request, no join."""
    is_t, is_e = F.col("kind") == "t", F.col("kind") == "e"
    return (
        records.groupBy("request_id")
        .agg(
            F.count(F.when(is_e, F.lit(1))).alias("errors"),
            F.count(F.when(is_t & F.col("action").isNotNull(), F.lit(1))).alias("transactions"),
        )
        .where(F.col("errors") > 0)
        .select("request_id", "errors", "transactions", (F.col("errors") * F.col("transactions")).alias("pairs"))
    )


def user_transaction_totals(transactions: DataFrame) -> DataFrame:
    """For every user: transactions, first currency in entry order, and distinct currencies."""
    return (
        transactions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min_by("currency", F.when(F.col("currency").isNotNull(), order_key())).alias("first_currency"),
            F.count_distinct("currency").alias("currencies"),
        )
    )


def sync_errors_over_time(sync_errors: DataFrame) -> DataFrame:
    """Monthly count of balance-sync failures (a failure logged twice counts twice)."""
    return monthly_counts(sync_errors)


def monthly_loss_by_currency(failed: DataFrame) -> DataFrame:
    """Per month of the transaction and currency: failed transactions and their debit and credit loss.

    ``failed`` is ``failed_with_time``: failed transactions with their own time.
    """
    rows = failed.where(F.col("time").isNotNull())
    return rows.groupBy(
        month_label(F.col("time")).alias("month"), F.coalesce("currency", F.lit(UNKNOWN)).alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("failed"),
        or_zero(F.sum(F.when(F.col("type") == "DEBIT", F.col("amount")))).cast("decimal(30,6)").alias("debit_loss"),
        or_zero(F.sum(F.when(F.col("type") == "CREDIT", F.col("amount")))).cast("decimal(30,6)").alias("credit_loss"),
    )


def top_users_by_loss(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (user, currency) rows with the largest debit loss. A top-k, so the limit is the point."""
    ranked = report.orderBy(F.desc("total_debit_loss"), "user_id", "currency").limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("total_debit_loss"), "user_id", "currency")).cast("int").alias("rank"),
        "user_id", "currency", "total_debit_loss", "total_error_transactions",
    )


# The columns that balance continuity and balance chains read from a transaction.
CHAIN_COLUMNS = (
    "transaction_id", "user_id", "currency", "old_balance", "new_balance", "time", "source_file", "entry_index",
)


def first_copy_per_transaction(transactions: DataFrame) -> DataFrame:
    """One row per transaction id: the copy with the least entry order."""
    first = F.min_by(F.struct(*[F.col(c) for c in transactions.columns]), order_key())
    return transactions.groupBy("transaction_id").agg(first.alias("r")).select("r.*")


def balance_continuity_breaks(transactions: DataFrame) -> DataFrame:
    """Transactions whose old balance differs from the same user's previous new balance in the
    same currency, in entry order; each transaction id counted once."""
    tx = first_copy_per_transaction(
        transactions.where(F.col("user_id").isNotNull() & F.col("transaction_id").isNotNull()).select(*CHAIN_COLUMNS)
    ).withColumn("currency", F.coalesce("currency", F.lit(UNKNOWN)))
    scanned = running(
        tx, ["user_id", "currency"], order_key(), time_segments(),
        {
            "previous_new_balance": ("previous", F.col("new_balance")),
            "previous_transaction_id": ("previous", F.col("transaction_id")),
        },
    )
    return scanned.where(
        F.col("old_balance").isNotNull() & F.col("previous_new_balance").isNotNull()
        & (F.col("old_balance") != F.col("previous_new_balance"))
    ).select(
        "user_id", "currency", "transaction_id", "time", "previous_transaction_id", "old_balance",
        "previous_new_balance",
        (F.col("old_balance") - F.col("previous_new_balance")).cast("decimal(21,6)").alias("gap"),
    )


def users_in_overdraft(transactions: DataFrame) -> DataFrame:
    """(user, currency) whose latest new balance is negative, with the time since which every
    balance has been negative. Uses only aggregates and a join, so a busy user is not one task."""
    tx = materialize(
        transactions.where(F.col("user_id").isNotNull() & F.col("new_balance").isNotNull())
        .select("user_id", F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"), "new_balance", "time",
                order_key().alias("_ord"))
    )
    keys = ["user_id", "currency"]
    latest = tx.groupBy(*keys).agg(
        F.max_by(F.struct("new_balance", "time"), "_ord").alias("last"),
        F.max(F.when(F.col("new_balance") >= 0, F.col("_ord"))).alias("last_ok"),
    ).where(F.col("last.new_balance") < 0)
    since = (
        tx.join(latest, keys)
        .where(F.col("last_ok").isNull() | (F.col("_ord") > F.col("last_ok")))
        .groupBy(*keys)
        .agg(F.min_by("time", "_ord").alias("negative_since"))
    )
    return latest.join(since, keys).select(
        *keys, F.col("last.new_balance").alias("balance"), F.col("last.time").alias("time"), "negative_since"
    )


def affected_users_per_month(sync_errors: DataFrame) -> DataFrame:
    """Per month: distinct users with a sync failure, and the failures."""
    return (
        sync_errors.where(F.col("time").isNotNull())
        .groupBy(month_label(F.col("time")).alias("month"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("sync_errors"))
    )
