"""Models learned from the logs: unusual error volume, unusual users and balance chains. Their outputs are scores and groupings rather than fixed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import order_key
from syncledger.operators.ordered import running, time_segments
from syncledger.plans.insights import CHAIN_COLUMNS, first_copy_per_transaction
from syncledger.plans.reports import UNKNOWN
from syncledger.session import materialize


def hourly_error_model(errors: DataFrame, threshold: float = 3.0, least_spread: float = 2.0, few_weeks: int = 4) -> DataFrame:
    """Errors per UTC hour against what is normal for that hour of the week.

    Every hour from the first to the last error is present (0 when quiet). It is compared with the
    same hour of all other weeks, never with itself, and if those are fewer than ``few_weeks``, also with the
    hours before and after it in all weeks. The score is its distance from their mean in spreads: their
    population deviation, but no less than chance alone gives (the root of the mean) nor than ``least_spread``.
    An hour is anomalous from ``threshold`` on; without other hours it has no score. The hour
    table grows with the time span, not with the data.
    """
    timed = errors.where(F.col("time").isNotNull())
    counts = materialize(
        timed.groupBy(F.date_trunc("hour", "time").alias("hour")).agg(F.count(F.lit(1)).alias("error_count"))
    )
    span = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).where(F.col("lo").isNotNull())
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("hour"))
    filled = hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count"),
        ((F.dayofweek("hour") - 1) * 24 + F.hour("hour")).alias("slot"),
    )
    sums = {"n": F.lit(1), "total": F.col("error_count"), "squares": F.col("error_count") * F.col("error_count")}
    seen = filled.withColumn("shift", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).groupBy(
        F.pmod(F.col("slot") + F.col("shift"), F.lit(168)).alias("slot")
    ).agg(*[
        F.sum(F.when(F.col("shift") == 0, value) if kind == "same" else value).alias(f"{kind}_{name}")
        for kind in ("same", "near") for name, value in sums.items()
    ])
    kind = F.col("same_n") - 1 < few_weeks
    others = {name: F.when(kind, F.col(f"near_{name}")).otherwise(F.col(f"same_{name}")) - own for name, own in sums.items()}
    known = filled.join(seen, "slot").select(
        "hour", "error_count", others["n"].alias("n"), others["total"].alias("total"), others["squares"].alias("squares")
    )
    expected = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    variance = F.greatest(F.col("squares") / F.nullif("n", F.lit(0)) - expected * expected, expected, F.lit(least_spread**2))
    z_score = (F.col("error_count") - expected) / F.sqrt(variance)
    return known.select(
        "hour", "error_count", expected.cast("double").alias("expected"),
        F.when(F.col("n") > 0, z_score).cast("double").alias("z_score"),
        F.coalesce((F.col("n") > 0) & (z_score >= threshold), F.lit(False)).alias("anomaly"),
    )


def user_anomaly_scores(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """Score users by how unusual their sync failures and overdrafts are.

    Per user: transactions, failed transactions (linked to a sync error of the same request),
    overdrafts (negative new balance), sync errors with a negative balance, and the failure
    rate. Each feature becomes a z-score against all users (the population means and
    deviations are one aggregate row); the score is the sum of the positive z-scores.
    """
    tx = transactions.where(F.col("user_id").isNotNull())
    failed_keys = sync_errors.where(F.col("request_id").isNotNull()).select("request_id", "user_id").distinct()
    linked = tx.join(failed_keys.withColumn("_failed", F.lit(1)), ["request_id", "user_id"], "left")
    per_user = linked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("_failed").alias("failed"),
        F.count(F.when(F.col("new_balance") < 0, F.lit(1))).alias("overdrafts"),
    )
    negative_sync = sync_errors.groupBy("user_id").agg(
        F.count(F.when((F.col("subscription_balance") < 0) | (F.col("payment_balance") < 0), F.lit(1))).alias("negative_syncs")
    )
    users = per_user.join(negative_sync, "user_id", "full").select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("transactions", "failed", "overdrafts", "negative_syncs")],
    ).withColumn("failure_rate", F.when(F.col("transactions") > 0, F.col("failed") / F.col("transactions")).otherwise(F.lit(0.0)))
    users = materialize(users)
    features = ["failed", "overdrafts", "negative_syncs", "failure_rate"]
    stats = users.agg(*[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    score = F.lit(0.0)
    for f in features:
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        if mean is None or not sd:
            continue
        score = score + F.greatest(F.lit(0.0), (F.col(f) - F.lit(mean)) / F.lit(sd))
    return users.withColumn("score", score.cast("double"))


def balance_chains(transactions: DataFrame) -> DataFrame:
    """Rebuild each user's balance chains.

    A transaction's predecessor is the latest earlier transaction of the same user and
    currency whose new balance equals its old balance (an as-of lookup per balance value, not
    a pairwise join). Chains are then resolved by pointer jumping: each round every
    transaction points to its predecessor's target and adds up the distance, until no
    pointer changes (about log2 of the longest chain rounds).
    Each round is checkpointed.
    """
    tx = first_copy_per_transaction(
        transactions.where(F.col("user_id").isNotNull() & F.col("transaction_id").isNotNull()).select(*CHAIN_COLUMNS)
    ).withColumn("currency", F.coalesce("currency", F.lit(UNKNOWN))).withColumn(
        "node", F.concat_ws("#", "source_file", F.col("entry_index").cast("string"))
    )
    tx = materialize(tx)
    producers = tx.where(F.col("new_balance").isNotNull()).select(
        "user_id", "currency", F.col("new_balance").alias("balance"), "time", "source_file", "entry_index",
        F.col("node").alias("made_by"), F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("node"),
    )
    consumers = tx.where(F.col("old_balance").isNotNull()).select(
        "user_id", "currency", F.col("old_balance").alias("balance"), "time", "source_file", "entry_index",
        F.lit(None).cast("string").alias("made_by"), F.lit(1).alias("_kind"), "node",
    )
    # a transaction's own new balance must not serve as its predecessor: consumers sort first
    order = F.struct(order_key(), (F.lit(1) - F.col("_kind")).alias("_consumer_first"))
    found = running(
        producers.unionByName(consumers), ["user_id", "currency", "balance"], order, time_segments(),
        {"parent": ("last", F.col("made_by"))},
    ).where(F.col("_kind") == 1).select("node", "parent")
    nodes = tx.join(found, "node", "left").select(
        "node", "user_id", "currency", "transaction_id", "time", "parent",
        F.col("parent").alias("target"), F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
    )
    nodes = materialize(nodes)
    roots, linked = nodes.where("target IS NULL"), nodes.where("target IS NOT NULL")
    while True:
        hop = linked.select(F.col("node").alias("target"), F.col("target").alias("next"), F.col("depth").alias("more"))
        linked = materialize(linked.join(hop, "target", "left").select(
            "node", "user_id", "currency", "transaction_id", "time", "parent",
            F.coalesce("next", "target").alias("target"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("_moved"),
        ))
        moved = not linked.where("_moved").isEmpty()
        linked = linked.drop("_moved")
        if not moved:
            break
    nodes = roots.unionByName(linked)

    names = tx.select(F.col("node").alias("parent"), F.col("transaction_id").alias("previous_transaction_id"))
    starts = tx.select(F.col("node").alias("root"), F.col("transaction_id").alias("chain_root_transaction_id"))
    return (
        nodes.withColumn("root", F.coalesce("target", "node"))
        .join(names, "parent", "left")
        .join(starts, "root", "left")
        .select(
            "user_id", "currency", "transaction_id", "time", "previous_transaction_id",
            "chain_root_transaction_id", (F.col("depth") + 1).cast("long").alias("chain_position"),
        )
    )
