"""Daily accounts: summaries that answer for any range of days, and what was owed at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.functions.columns import or_zero, order_key
from syncledger.operators.ordered import running, time_segments
from syncledger.plans.insights import first_copy_per_transaction
from syncledger.plans.reports import UNKNOWN

DAY_SUMMARIES = "transactions long, users binary, failed_users binary, amounts binary, day date"
USER_ENTRIES = 14  # a sketch counts up to 2^14 users exactly, and more within about 1 percent
AMOUNT_ENTRIES = 400  # ranks of amounts are right within about 1 percent


def day_summaries(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """``day, transactions, users, failed_users, amounts``: each UTC day's transactions, and sketches of
    its users, of those with a failed transaction, and of its amounts, which can be merged over days.

    A transaction failed if its request has a sync failure of its user. Rows without a time are left out.
    """
    failures = sync_errors.where(F.col("request_id").isNotNull()).select("request_id", "user_id", F.lit(1).alias("hit")).distinct()
    user = F.concat(F.lit("u"), "user_id")  # a sketch would not count an empty id
    return transactions.where(F.col("time").isNotNull()).join(failures, ["request_id", "user_id"], "left").groupBy(
        F.to_date("time").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.theta_sketch_agg(user, USER_ENTRIES).alias("users"),
        F.theta_sketch_agg(F.when(F.col("hit").isNotNull(), user), USER_ENTRIES).alias("failed_users"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_ENTRIES).alias("amounts"),
    )


def store_days(summaries: DataFrame, path: str) -> None:
    """Write summaries to the table at ``path``; a day that it has already is replaced, others stay."""
    columns = [part.split()[0] for part in DAY_SUMMARIES.split(", ")]
    summaries.select(columns).hint("rebalance", F.col("day")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(path)


def trailing_ranges(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``first_day, last_day``: for every day from the first to the last one stored, the days of each length that end on it."""
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("last_day")
    )
    length = F.explode(F.array(*map(F.lit, lengths)))
    return ends.select("last_day", length.alias("n")).select(F.date_sub("last_day", F.col("n") - 1).alias("first_day"), "last_day")


def range_totals(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Totals of each range of days (``first_day`` and ``last_day``, both included), from the summaries alone.

    Users are exact up to 2^14 and within 5 percent beyond; ``median_amount`` has between 45 and 55 percent of the
    amounts below it. A range without transactions has zeros and no median.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day", "left").groupBy("first_day", "last_day").agg(
        F.sum("transactions").alias("transactions"), F.theta_union_agg("users", USER_ENTRIES).alias("users"),
        F.theta_union_agg("failed_users", USER_ENTRIES).alias("failed_users"), F.kll_merge_agg_double("amounts", AMOUNT_ENTRIES).alias("amounts"),
    )
    median = F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select(
        "first_day", "last_day", or_zero(F.col("transactions")).cast("long").alias("transactions"),
        *[or_zero(F.theta_sketch_estimate(c)).cast("long").alias(c) for c in ("users", "failed_users")],
        median.cast("decimal(20,6)").alias("median_amount"),
    )


def wallet_liability_by_day(transactions: DataFrame) -> DataFrame:
    """What users had in their wallets, and had overdrawn, at the end of each UTC day, per currency.

    A balance stands until the user's next transaction in the currency. Each wallet gives one row a day
    on which it changed, with the difference to the day before; the sums of those differences per
    day, few rows, are added up over time. A currency's days run from its first transaction to the last of all.
    Transactions without a user, new balance or time are left out.
    """
    known = transactions.where("user_id IS NOT NULL AND new_balance IS NOT NULL AND time IS NOT NULL")
    closing = known.groupBy("user_id", F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"), F.to_date("time").alias("day")).agg(
        F.max_by("new_balance", F.struct("time", "source_file", "entry_index")).alias("balance")
    )
    before = F.lag("balance").over(Window.partitionBy("user_id", "currency").orderBy("day"))
    zero = F.lit(0).cast("decimal(20,6)")
    measures = {
        "users": lambda b: b.isNotNull().cast("long"), "owed": lambda b: F.greatest(F.coalesce(b, zero), zero),
        "overdrawn": lambda b: F.least(F.coalesce(b, zero), zero), "overdrawn_users": lambda b: (F.coalesce(b, zero) < 0).cast("long"),
    }
    changes = closing.withColumn("before", before).groupBy("currency", "day").agg(
        *[F.sum(of(F.col("balance")) - of(F.col("before"))).alias(name) for name, of in measures.items()]
    )
    last = changes.agg(F.max("day").alias("last"))
    days = changes.groupBy("currency").agg(F.min("day").alias("first")).join(F.broadcast(last)).select(
        "currency", F.explode(F.sequence("first", "last")).alias("day")
    )
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = {"users": "long", "owed": "decimal(30,6)", "overdrawn": "decimal(30,6)", "overdrawn_users": "long"}
    return days.join(changes, ["currency", "day"], "left").select(
        "day", "currency", *[or_zero(F.sum(name).over(so_far)).cast(kind).alias(name) for name, kind in kinds.items()]
    )


LEDGER_FIELDS = ("user_id", "amount", "old_balance", "new_balance")


def incomplete_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions that can't be replayed, because a field of the ledger is missing."""
    return transactions.where(" OR ".join(f"{name} IS NULL" for name in LEDGER_FIELDS))


def ledger_reconciliation(transactions: DataFrame) -> DataFrame:
    """Each wallet's logged balance against the one that its transactions add up to.

    Of transactions logged again only the first counts. Debits take their amount from the opening
    balance and credits add it; any other type moves the balance as logged. ``drift`` is what the last logged
    balance has too much; ``stale_drift`` is the part of it that came from transactions which began with
    another balance than the one before them left. ``drift_since`` is the time of the first transaction after which the balances differ.
    """
    whole = transactions.where(" AND ".join(f"{name} IS NOT NULL" for name in LEDGER_FIELDS))
    columns = ["transaction_id", "user_id", "currency", "type", "amount", "old_balance", "new_balance", "time", "source_file", "entry_index"]
    once = first_copy_per_transaction(whole.select(*columns)).withColumn("currency", F.coalesce("currency", F.lit(UNKNOWN)))
    moved = F.when(F.col("type") == "DEBIT", -F.col("amount")).when(F.col("type") == "CREDIT", F.col("amount")).otherwise(
        F.col("new_balance") - F.col("old_balance")
    ).cast("decimal(30,6)")
    wallet = ["user_id", "currency"]
    steps = running(once.withColumn("moved", moved), wallet, order_key(), time_segments(), {"so_far": ("sum", F.col("moved"))})
    total = lambda c: F.sum(c).cast("decimal(30,6)")
    # the balance left over once all movements up to a transaction are taken back
    left = (F.col("new_balance") - F.col("so_far")).cast("decimal(30,6)")
    wallets = steps.groupBy(*wallet).agg(
        F.count(F.lit(1)).alias("transactions"), F.min_by("old_balance", order_key()).alias("opening_balance"),
        total("moved").alias("movements"), F.max_by("new_balance", order_key()).alias("closing_balance"),
        (total("old_balance") - total("new_balance")).alias("steps"),
    )
    opening = wallets.select(*wallet, "opening_balance")
    since = steps.select(*wallet, left.alias("left"), order_key().alias("at")).join(opening, wallet).where("left <> opening_balance").groupBy(*wallet).agg(
        F.min("at").alias("at")
    ).select(*wallet, F.col("at.time").alias("drift_since"))
    expected = F.col("opening_balance") + F.col("movements")
    money = lambda c: c.cast("decimal(30,6)")
    return wallets.join(since, wallet, "left").select(
        *wallet, "transactions", "opening_balance", "movements", money(expected).alias("expected_balance"), "closing_balance",
        money(F.col("closing_balance") - expected).alias("drift"),
        money(F.col("steps") - F.col("opening_balance") + F.col("closing_balance")).alias("stale_drift"), "drift_since",
    )
