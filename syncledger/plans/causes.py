"""Why transactions fail: attributes that failures share, and what happens in a request before one."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncledger.functions.columns import order_key
from syncledger.operators.extract import is_error, is_transaction, sync_error_pattern, transaction_values
from syncledger.plans.reports import UNKNOWN
from syncledger.session import materialize

ATTRIBUTES = ("type", "source", "action", "currency", "hour")


def failure_causes(transactions: DataFrame, sync_errors: DataFrame, min_transactions: int = 20, min_lift: float = 1.5) -> DataFrame:
    """Combinations of attributes with far more failures than expected.

    A transaction failed if its request has a sync failure of its user. A combination fixes one or
    more of ``ATTRIBUTES`` (the hour is that of the UTC day; NULL values are ``UNKNOWN``, attributes it
    leaves open are NULL). It is returned if at least ``min_transactions`` have it, its failure rate
    is ``min_lift`` times that of all transactions or more, and higher than that of every
    combination with one attribute less, so that each attribute adds to the explanation.

    Transactions are first counted per full combination; all others are sums of those counts.
    """
    failures = sync_errors.where(F.col("request_id").isNotNull()).select("request_id", "user_id", F.lit(1).alias("hit")).distinct()
    values = [F.coalesce(F.date_format("time", "HH") if name == "hour" else F.col(name), F.lit(UNKNOWN)).alias(name) for name in ATTRIBUTES]
    full = transactions.join(failures, ["request_id", "user_id"], "left").groupBy(*values).agg(
        F.count(F.lit(1)).alias("transactions"), F.count("hit").alias("failed")
    )
    cube = full.cube(*ATTRIBUTES).agg(F.sum("transactions").alias("transactions"), F.sum("failed").alias("failed"))

    def name_of(left_out: str | None = None) -> Column:
        """The combination as text, by its given attributes only."""
        return F.to_json(F.struct(*[F.col(name) for name in ATTRIBUTES if name != left_out]))

    cube = materialize(cube.withColumn("name", name_of()))
    whole = cube.where(F.col("name") == "{}").select(F.col("transactions").alias("all_transactions"), F.col("failed").alias("all_failed")).first()
    if whole is None or not whole["all_failed"]:
        return cube.select(*ATTRIBUTES, "transactions", "failed", F.lit(0.0).alias("failure_rate"), F.lit(0.0).alias("lift")).limit(0)
    n, failed = F.lit(whole["all_transactions"]), F.lit(whole["all_failed"])
    frequent = cube.where(
        (F.col("name") != "{}") & (F.col("transactions") >= min_transactions) & (F.col("failed") > 0)
        & (F.col("failed") * n >= F.lit(Decimal(str(min_lift))) * failed * F.col("transactions"))
    )
    shorter = F.explode(F.array_compact(F.array(*[F.when(F.col(name).isNotNull(), name_of(name)) for name in ATTRIBUTES])))
    above = cube.select(F.col("name").alias("shorter"), F.col("transactions").alias("of"), F.col("failed").alias("among"))
    explained = frequent.withColumn("shorter", shorter).join(above, "shorter").where(
        F.col("failed") * F.col("of") <= F.col("among") * F.col("transactions")
    )
    rate = F.col("failed") / F.col("transactions")
    return frequent.join(explained.select("name").distinct(), "name", "left_anti").select(
        *ATTRIBUTES, "transactions", "failed", rate.alias("failure_rate"), (rate / (failed / n)).alias("lift")
    )


# The words that begin a message, up to the first one with a digit, a quote or a brace.
FIRST_WORDS = r"^\s*((?:[^\s\d'\"{]+(?=\s|\z)\s*)*)"


def entry_label() -> Column:
    """What an entry of a request stands for in a sequence."""
    overdraft = transaction_values("exact")["new_balance"] < 0
    words = F.regexp_replace(F.regexp_extract(F.substring_index("message", "\n", 1), FIRST_WORDS, 1), r"\s+", " ")
    return F.when(is_transaction("exact"), F.when(overdraft, F.lit("overdraft")).otherwise(F.lit("transaction"))).otherwise(F.trim(words))


def contained(labels: list[str], tree: dict) -> Iterator[str]:
    """The sequences of ``tree`` that occur in ``labels`` in order, read once: each node waits for
    the labels that would continue it."""
    waiting: dict[str, list[dict]] = {}

    def wait(node: dict) -> None:
        for label, child in node["next"].items():
            waiting.setdefault(label, []).append(child)

    wait(tree)
    for label in labels:
        for node in waiting.pop(label, []):
            yield node["name"]
            wait(node)


def tree_of(sequences: list[list[str]]) -> dict:
    """The sequences as a tree; each prefix of a frequent sequence is frequent too."""
    root = {"name": "", "next": {}}
    for sequence in sequences:
        node = root
        for k, label in enumerate(sequence, 1):
            node = node["next"].setdefault(label, {"name": " > ".join(sequence[:k]), "next": {}})
    return root


def failure_precursors(entries: DataFrame, min_support: float = 0.05, max_length: int = 4) -> DataFrame:
    """Sequences of entries that often precede a failed sync, and how often each ends in one.

    Entries with a level are labelled (see ``entry_label``) and ordered within their request; a
    request that failed counts up to its first sync failure. A sequence of one to ``max_length``
    labels occurs if a request has them in this order, with others between or not. Returned are
    those of at least ``min_support`` of the failed requests, and two, with the failed and the
    succeeded requests that contain them.

    A run of one label longer than ``max_length`` can't hold more sequences than one of that
    length, so the rest of the run is left out before a request's labels meet.
    """
    failed_here = is_error() & F.col("message").rlike(sync_error_pattern("exact"))
    steps = materialize(entries.where(F.col("secondary_req_id").isNotNull() & (F.col("level").isNotNull() | failed_here)).select(
        F.col("secondary_req_id").alias("request"), order_key().alias("at"),
        F.when(F.col("level").isNotNull(), entry_label()).otherwise(F.lit("")).alias("label"),
        F.coalesce(failed_here, F.lit(False)).alias("failure"),
    ))
    ends = steps.where("failure").groupBy("request").agg(F.min("at").alias("end"))
    before = steps.join(ends, "request", "left").where((F.col("end").isNull() | (F.col("at") < F.col("end"))) & (F.col("label") != ""))
    in_order = Window.partitionBy("request").orderBy("at")
    repeated = F.lit(True)
    for back in range(1, max_length + 1):
        repeated = repeated & F.coalesce(F.lag("label", back).over(in_order) == F.col("label"), F.lit(False))
    short = before.withColumn("repeated", repeated).where("NOT repeated").groupBy("request").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "label"))), lambda s: s["label"]).alias("labels"),
        F.first("end").isNotNull().alias("failed"),
    )
    requests = materialize(short)
    n_failed = ends.count()
    columns = "sequence string, failed long, succeeded long, failure_rate double"
    if not n_failed:
        return entries.sparkSession.createDataFrame([], columns)
    # the share is one of all failed requests, also of those with nothing before the failure
    least = max(2, math.ceil(Decimal(str(min_support)) * n_failed))
    sequences = requests.where("failed").select(F.transform("labels", lambda label: F.array(label)).alias("sequence"))
    n_sequences = sequences.count()
    if n_sequences < least:
        return entries.sparkSession.createDataFrame([], columns)
    miner = PrefixSpan(minSupport=(least - 0.5) / n_sequences, maxPatternLength=max_length)
    frequent = miner.findFrequentSequentialPatterns(sequences).where(F.col("freq") >= least)
    tree = tree_of([[label for (label,) in row["sequence"]] for row in frequent.select("sequence").toLocalIterator()])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["labels"].to_pylist(), batch["failed"].to_pylist(), strict=True)
            found = [(name, failed) for labels, failed in rows for name in contained(labels, tree)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.string()), pa.array([f for _, f in found], pa.bool_())], ["sequence", "hit"]
            )

    counts = requests.mapInArrow(find, "sequence string, hit boolean").groupBy("sequence").agg(
        F.count(F.when(F.col("hit"), F.lit(1))).alias("failed"), F.count(F.when(~F.col("hit"), F.lit(1))).alias("succeeded")
    )
    return counts.withColumn("failure_rate", F.col("failed") / (F.col("failed") + F.col("succeeded")))
