"""Approximate forms of the reports for very large log sets: one pass, bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import month_label
from syncledger.plans.insights import error_reason
from syncledger.plans.reports import UNKNOWN
from syncledger.session import materialize


def approx_affected_users_per_month(sync_errors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: distinct users estimated with HyperLogLog++ (relative error ``rsd``), exact failures."""
    return (
        sync_errors.where(F.col("time").isNotNull())
        .groupBy(month_label(F.col("time")).alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("sync_errors"))
    )


def approx_loss_quantiles(failed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency: exact count of failed transactions with an amount, and approximate
    median, 90th and 99th percentile of the amounts (rank error at most 1/``accuracy``)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        failed.where(F.col("amount").isNotNull())
        .groupBy(F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"))
        .agg(F.count(F.lit(1)).alias("failed"), q.alias("q"))
        .select(
            "currency", "failed",
            F.col("q")[0].cast("decimal(20,6)").alias("p50"),
            F.col("q")[1].cast("decimal(20,6)").alias("p90"),
            F.col("q")[2].cast("decimal(20,6)").alias("p99"),
        )
    )


def approx_top_error_reasons(errors: DataFrame, k: int = 20, tracked: int = 8192) -> DataFrame:
    """The ``k`` most frequent error reasons, with exact counts.

    A frequent-items sketch of bounded size, merged over all tasks, names the candidates;
    only their errors are then counted. Any reason with more than about one in ``tracked``
    of all errors is among the candidates.
    """
    reasons = materialize(errors.select(error_reason(F.col("message")).alias("reason")))
    sketch = reasons.agg(F.expr(f"approx_top_k(reason, {4 * k}, {tracked})").alias("top"))
    candidates = sketch.select(F.explode("top.item").alias("candidate"))
    counted = (
        reasons.join(F.broadcast(candidates), F.col("reason") == F.col("candidate"))
        .groupBy("reason").agg(F.count(F.lit(1)).alias("errors"))
    )
    return counted.orderBy(F.desc("errors"), "reason").limit(k)
