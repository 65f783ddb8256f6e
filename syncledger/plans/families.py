"""Families of error messages: a tree over their words that finds the variable places itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import order_key
from syncledger.plans.insights import error_reason
from syncledger.session import materialize

FREE = "<*>"
BRANCHES = 64


def error_message_families(errors: DataFrame, depth: int = 16, repeats: int = 5) -> DataFrame:
    """Group errors whose first lines differ only in free words.

    The lines are led down a tree, word by word. A word with a digit or a quote is free. So is a rare
    one (under ``repeats`` times, or one in a hundred) at an open place: one where more than
    ``BRANCHES`` different words follow the words before, or where they repeat less than
    ``repeats`` times on average. The first word is never rare. Free words in a row count as one, so free text of any length gives
    one family, ``<*>`` in its template; words beyond ``depth`` are free. Each level aggregates the
    distinct lines, never the errors themselves.

    Returns ``family_id, template, errors, variants`` (different lines), ``example`` (the first),
    ``first_time`` and ``last_time``.
    """
    lines = materialize(errors.groupBy(error_reason(F.col("message")).alias("reason")).agg(
        F.count(F.lit(1)).alias("errors"), F.min(order_key()).alias("first"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    ))
    words = F.filter(F.split("reason", r"\s+"), lambda w: w != "")
    words = F.transform(words, lambda w: F.when(w.rlike("[0-9'\"]"), F.lit(FREE)).otherwise(w))
    led = lines.select("reason", "errors", words.alias("words"), F.lit("").alias("family"))
    longest = min(depth, led.agg(F.max(F.size("words"))).first()[0] or 0)
    for place in range(longest):
        led = led.withColumn("word", F.get("words", F.lit(place)))
        branches = led.where("word IS NOT NULL").groupBy("family", "word").agg(F.sum("errors").alias("n"))
        places = branches.groupBy("family").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        is_open = (F.col("kinds") > BRANCHES) | (F.col("kinds") * repeats > F.col("total"))
        rare = (F.col("n") < repeats) | (F.col("n") * 100 < F.col("total"))
        free = (F.col("word") == FREE) | (is_open & rare & F.lit(place > 0))
        step = F.when(~free, F.concat_ws(" ", F.nullif("family", F.lit("")), "word")).when(
            F.col("family").endswith(FREE), F.col("family")
        ).otherwise(F.concat_ws(" ", F.nullif("family", F.lit("")), F.lit(FREE)))
        steps = branches.join(places, "family").select("family", "word", step.alias("next"))
        led = materialize(led.join(steps, ["family", "word"], "left").select(
            "reason", "errors", "words", F.coalesce("next", "family").alias("family")
        ))
    more = (F.size("words") > depth) & ~F.col("family").endswith(FREE)
    template = F.when(more, F.concat_ws(" ", "family", F.lit(FREE))).otherwise(F.col("family"))
    found = lines.join(led.select("reason", template.alias("template")), "reason")
    return found.groupBy("template").agg(
        F.sum("errors").alias("errors"), F.count(F.lit(1)).alias("variants"), F.min_by("reason", "first").alias("example"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    ).withColumn("family_id", F.md5("template"))
