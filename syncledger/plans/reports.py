"""The balance-sync reports: affected users, monthly errors, error reasons, loss per currency.

Each report is a function of parsed tables. ``mode="parity"`` keeps the established
counting rules (links multiply, NULL requests match each other, a user's loss is booked to
their first currency); ``mode="exact"`` corrects them.

Link counting never materialises the transaction x error pairs: sync errors are first
reduced to one row per (request, user) with their count, so a request with many
transactions and many errors costs one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import month_label, or_zero, order_key
from syncledger.operators.extract import _check_mode, records_of
from syncledger.operators.ordered import running, time_segments

UNKNOWN = "UNKNOWN"
REQUEST_SEGMENT_SECONDS = 60


def _keyed(value) -> F.Column:
    """The entry order key with ``value`` appended as a last field."""
    return F.struct(
        F.col("time").isNull().alias("time_missing"), "time", "source_file", "entry_index", value.alias("value")
    )


def _sum_money(c) -> F.Column:
    return or_zero(F.sum(c)).cast("decimal(30,6)")


def balance_sync_report(transactions: DataFrame, sync_errors: DataFrame, mode: str = "parity") -> DataFrame:
    """Per affected user: transactions, failed (linked) transactions, debit and credit loss,
    and the first linked sync-error time.

    ``transactions`` and ``sync_errors`` must come from the same rule set as ``mode``.
    """
    return balance_sync_from_records(records_of(transactions=transactions, sync_errors=sync_errors), mode)


def balance_sync_from_records(records: DataFrame, mode: str = "parity") -> DataFrame:
    """The balance-sync report from tagged records (``t`` transactions, ``s`` sync errors).

    No join: records are counted per (request, user) first, then per user. In ``parity`` a
    transaction is linked to every sync error of its request and user (NULL requests match
    each other), so a key with m transactions and n errors adds m x n links and n times each
    loss. In ``exact`` a transaction of a key with a sync error and a request is linked once,
    and rows are per user and the transaction's currency.
    """
    _check_mode(mode)
    r = records.where(F.col("kind").isin("t", "s") & F.col("user_id").isNotNull())
    is_t, is_s = F.col("kind") == "t", F.col("kind") == "s"
    if mode == "parity":
        per_key = r.groupBy("request_id", "user_id").agg(
            F.count(F.when(is_t, F.lit(1))).alias("n_tx"),
            F.count(F.when(is_s, F.lit(1))).alias("n_err"),
            F.sum(F.when(is_t & (F.col("type") == "DEBIT"), F.col("amount"))).alias("debit"),
            F.sum(F.when(is_t & (F.col("type") == "CREDIT"), F.col("amount"))).alias("credit"),
            F.min(F.when(is_s, F.col("time"))).alias("err_time"),
            # the first currency in entry order: the least order key, with the currency as its
            # last field (order keys are unique, so the currency never decides the order)
            F.min(F.when(is_t & F.col("currency").isNotNull(), _keyed(F.col("currency")))).alias("cur_key"),
        )
        linked = F.col("n_tx") * F.col("n_err")
        report = per_key.groupBy("user_id").agg(
            F.sum("n_tx").alias("total_transactions"),
            F.sum(linked).alias("total_error_transactions"),
            _sum_money(F.col("debit") * F.col("n_err")).alias("total_debit_loss"),
            _sum_money(F.col("credit") * F.col("n_err")).alias("total_credit_loss"),
            F.min(F.when(linked > 0, F.col("err_time"))).alias("first_error_time"),
            F.min("cur_key").alias("cur_key"),
        ).where(F.col("total_error_transactions") > 0)
        report = report.withColumn("currency", F.coalesce(F.col("cur_key.value"), F.lit("0")))
    else:
        cur = F.when(is_t, F.coalesce(F.col("currency"), F.lit(UNKNOWN)))
        per_currency = r.groupBy("request_id", "user_id", cur.alias("cur")).agg(
            F.count(F.when(is_t, F.lit(1))).alias("n_tx"),
            F.count(F.when(is_s, F.lit(1))).alias("n_err"),
            F.sum(F.when(is_t & (F.col("type") == "DEBIT"), F.col("amount"))).alias("debit"),
            F.sum(F.when(is_t & (F.col("type") == "CREDIT"), F.col("amount"))).alias("credit"),
            F.min(F.when(is_s, F.col("time"))).alias("err_time"),
        )
        # the errors of each (request, user), attached to its per-currency transaction counts:
        # both sides are already aggregated, so a busy request is a few rows here
        errors_per_key = per_currency.where(F.col("cur").isNull()).select(
            "request_id", "user_id", (F.col("n_err") > 0).alias("failed"), "err_time"
        )
        tx_per_key = per_currency.where(F.col("cur").isNotNull()).drop("n_err", "err_time")
        linked = F.coalesce(F.col("failed"), F.lit(False)) & F.col("request_id").isNotNull()
        report = (
            tx_per_key.join(errors_per_key, ["request_id", "user_id"], "left")
            .groupBy("user_id", F.col("cur").alias("currency"))
            .agg(
                F.sum("n_tx").alias("total_transactions"),
                F.sum(F.when(linked, F.col("n_tx")).otherwise(F.lit(0))).alias("total_error_transactions"),
                _sum_money(F.when(linked, F.col("debit"))).alias("total_debit_loss"),
                _sum_money(F.when(linked, F.col("credit"))).alias("total_credit_loss"),
                F.min(F.when(linked, F.col("err_time"))).alias("first_error_time"),
            )
            .where(F.col("total_error_transactions") > 0)
        )
    return report.select(
        "user_id",
        F.col("total_transactions").cast("long"),
        "currency",
        F.col("total_error_transactions").cast("long"),
        "total_debit_loss",
        "total_credit_loss",
        "first_error_time",
    )


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Rows with a time, counted per UTC calendar month (yyyy-MM); months without rows are absent."""
    return (
        rows.where(F.col("time").isNotNull())
        .groupBy(month_label(F.col("time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy("month")
    )


def errors_over_time(errors: DataFrame) -> DataFrame:
    """Monthly count of all error entries: the data of the trend chart."""
    return monthly_counts(errors)


def top_error_reasons(errors: DataFrame, transactions: DataFrame, mode: str = "parity") -> DataFrame:
    """Error counts per transaction action of the same request.

    ``parity`` counts error x transaction pairs of a request (NULL requests pair with each
    other) and leaves out errors without an action. ``exact`` counts each error once, under
    the action of the latest transaction of its request not after it, or ``UNKNOWN``.
    """
    return top_error_reasons_from_records(records_of(transactions=transactions, errors=errors), mode)


def top_error_reasons_from_records(records: DataFrame, mode: str = "parity") -> DataFrame:
    """``top_error_reasons`` from tagged records (``t`` transactions, ``e`` errors).

    Parity pairs are counted without forming them: per request, errors x transactions of
    each action, summed per action.
    """
    _check_mode(mode)
    is_t, is_e = F.col("kind") == "t", F.col("kind") == "e"
    if mode == "parity":
        r = records.where(is_e | (is_t & F.col("action").isNotNull()))
        per_action = r.groupBy("request_id", F.when(is_t, F.col("action")).alias("tag")).agg(
            F.count(F.when(is_e, F.lit(1))).alias("n_e"), F.count(F.when(is_t, F.lit(1))).alias("n_t")
        )
        # errors per request attached to its per-action transaction counts (both aggregated)
        errors_per_request = per_action.where(F.col("tag").isNull()).select(F.col("request_id").alias("e_request"), "n_e")
        counted = (
            per_action.where(F.col("tag").isNotNull()).drop("n_e")
            .join(errors_per_request, F.col("request_id").eqNullSafe(F.col("e_request")))
            .groupBy(F.col("tag").alias("action"))
            .agg(F.sum(F.col("n_e") * F.col("n_t")).alias("error_count"))
            .where(F.col("error_count") > 0)
        )
    else:
        counted = _error_actions(records).groupBy("action").agg(F.count(F.lit(1)).alias("error_count"))
    return counted.select("action", F.col("error_count").cast("long")).orderBy(F.desc("error_count"), "action")


def action_of_errors(errors: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each error with the action of the latest transaction of its request at or before it.

    An as-of lookup: transactions and errors of a request are merged in entry order
    (a transaction sorts before an error of the same entry), and each error takes the last
    action seen so far. Errors without a request or a prior action get ``UNKNOWN``.
    """
    return _error_actions(records_of(transactions=transactions, errors=errors))


def _error_actions(records: DataFrame) -> DataFrame:
    is_t, is_e = F.col("kind") == "t", F.col("kind") == "e"
    merged = records.where(
        F.col("request_id").isNotNull() & (is_e | (is_t & F.col("action").isNotNull()))
    ).select(
        "request_id", "time", "source_file", "entry_index", F.when(is_t, F.col("action")).alias("action"),
        F.when(is_t, F.lit(0)).otherwise(F.lit(1)).alias("_kind"),
    )
    order = F.struct(order_key(), F.col("_kind"))
    # requests are short-lived, so a busy request is cut into one-minute segments
    segments = time_segments(seconds=REQUEST_SEGMENT_SECONDS)
    scanned = running(merged, ["request_id"], order, segments, {"_asof": ("last", F.col("action"))})
    with_request = scanned.where(F.col("_kind") == 1).select(
        "request_id", "time", "source_file", "entry_index", F.coalesce("_asof", F.lit(UNKNOWN)).alias("action")
    )
    without_request = records.where(is_e & F.col("request_id").isNull()).select(
        "request_id", "time", "source_file", "entry_index", F.lit(UNKNOWN).alias("action")
    )
    return with_request.unionByName(without_request)


def loss_by_currency(balance_sync: DataFrame) -> DataFrame:
    """Debit and credit loss per currency, summed over a balance-sync report."""
    return (
        balance_sync.groupBy("currency")
        .agg(
            F.sum("total_debit_loss").cast("decimal(30,6)").alias("total_debit_loss"),
            F.sum("total_credit_loss").cast("decimal(30,6)").alias("total_credit_loss"),
        )
        .orderBy("currency")
    )


def report_chart_data(errors_by_month: DataFrame, reasons: DataFrame, losses: DataFrame) -> DataFrame:
    """The data behind the three report charts as one long table.

    ``position`` is the 1-based place of the category in its report's order. The reports are
    small (months, actions, currencies), so each is numbered with one ordered window.
    """
    from pyspark.sql import Window

    line = errors_by_month.select(
        F.lit("errors_over_time").alias("chart"), F.lit("line").alias("kind"), F.lit("error_count").alias("series"),
        F.col("month").alias("category"),
        F.row_number().over(Window.orderBy("month")).alias("position"),
        F.col("error_count").cast("double").alias("value"),
    )
    pie = reasons.select(
        F.lit("top_error_reasons").alias("chart"), F.lit("pie").alias("kind"), F.lit("error_count").alias("series"),
        F.col("action").alias("category"),
        F.row_number().over(Window.orderBy(F.desc("error_count"), "action")).alias("position"),
        F.col("error_count").cast("double").alias("value"),
    )
    ranked = losses.select("*", F.row_number().over(Window.orderBy("currency")).alias("position"))
    columns = ranked.select(
        F.lit("loss_by_currency").alias("chart"), F.lit("column").alias("kind"),
        F.explode(F.array(
            F.struct(F.lit("total_debit_loss").alias("series"), F.col("total_debit_loss").cast("double").alias("value")),
            F.struct(F.lit("total_credit_loss").alias("series"), F.col("total_credit_loss").cast("double").alias("value")),
        )).alias("s"),
        F.col("currency").alias("category"), "position",
    ).select("chart", "kind", "s.series", "category", "position", "s.value")
    return line.unionByName(pie).unionByName(columns).select(
        "chart", "kind", "series", "category", F.col("position").cast("int"), "value"
    )
