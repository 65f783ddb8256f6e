"""Runs of sync failures per user, and how many other users failed at the same time.

Users who failed during a burst are counted without pairing bursts: in an outage thousands of
users fail together, and their pairs would be millions. A user has a failure in a period unless
none came before its end, or the last one before its start was followed by none until its end.
The second number asks for bursts that ended before one time and whose successor began by
another. Bursts are therefore ranked by their end and put into blocks of 1, 2, 4, ... ranks;
"ended before" is then a few whole blocks, and in each the successors are counted by a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.operators.ordered import running
from syncledger.session import materialize

QUIET_SECONDS = 1800
# Width of the time segments of running sums over all users.
SEGMENT_MICROS = 60_000_000
STARTED, ASKED, ENDED = 0, 1, 2  # of equal times, a start counts for the question and an end does not


def user_bursts(sync_errors: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """``user_id, start_time, end_time, failures``: failures at most ``quiet`` seconds apart are one burst.

    Failures without a time are left out. Sessions are merged before the shuffle, so a user with very
    many failures sends few rows.
    """
    sync_errors.sparkSession.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    return (
        sync_errors.where(F.col("time").isNotNull())
        .groupBy("user_id", F.session_window("time", f"{quiet} seconds"))
        .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("failures"))
        .drop("session_window")
    )


def failure_bursts(sync_errors: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """Each user's bursts of failures, with their length and the ``other_users`` that had a failure
    between ``quiet`` seconds before the burst and ``quiet`` seconds after it."""
    bursts = materialize(user_bursts(sync_errors, quiet))
    own = Window.partitionBy("user_id").orderBy("start_time")  # a user has at most one burst per quiet time
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    nothing = F.lit(None).cast("long")

    def moment(at, role: int, first=F.lit(False), successor=nothing, opens=F.lit(False), until=nothing):
        return F.struct(
            at.alias("at"), F.lit(role).alias("role"), first.alias("first"), successor.alias("successor"), opens.alias("opens"), until.alias("until")
        )

    margin = quiet * 1_000_000
    moments = bursts.select(
        "user_id", "start_time", F.lag("start_time").over(own).isNull().alias("first"), F.lead(start).over(own).alias("successor"),
        start.alias("start"), end.alias("end"),
    ).select("user_id", "start_time", F.explode(F.array(
        moment(F.col("start"), STARTED, first=F.col("first")),
        moment(F.col("end"), ENDED, successor=F.col("successor")),
        moment(F.col("start") - margin, ASKED, opens=F.lit(True), until=F.col("end") + margin),
        moment(F.col("end") + margin, ASKED),
    )).alias("m")).select("user_id", "start_time", "m.*", F.lit(0).alias("all"))
    followed = (F.col("role") == ENDED) & F.col("successor").isNotNull()
    placed = materialize(running(moments, ["all"], F.struct("at", "role", "user_id", "start_time"), {"_seg": F.floor(F.col("at") / SEGMENT_MICROS)}, {
        "users": ("sum", F.col("first").cast("long")),
        "ended": ("sum", (F.col("role") == ENDED).cast("long")),
        "rank": ("sum", followed.cast("long")),
    }))
    # users who had begun to fail, less bursts that had ended, less the user of the burst itself
    begun = placed.where(F.col("role") == ASKED).select(
        "user_id", "start_time", F.when(F.col("opens"), -F.col("ended")).otherwise(F.col("users") - 1).alias("n")
    )
    counts = begun.unionByName(_succeeded(placed, followed)).groupBy("user_id", "start_time").agg(F.sum("n").cast("long").alias("other_users"))
    return bursts.join(counts, ["user_id", "start_time"]).select(
        "user_id", "start_time", "end_time", "failures", ((end - start) / F.lit(1_000_000.0)).alias("duration_seconds"), "other_users"
    )


def _succeeded(placed: DataFrame, followed) -> DataFrame:
    """For each opening question, parts of the number ``n`` of bursts ended before it whose successor began by its ``until``."""
    levels = F.sequence(F.lit(0), F.lit(max((placed.agg(F.max("rank")).first()[0] or 0).bit_length(), 1)))
    rank = F.col("rank")
    # the first r ranks are one block for each bit set in r; these blocks have even numbers
    block = lambda level: F.when(followed, F.call_function("shiftright", rank - 1, level)).otherwise(F.call_function("shiftright", rank, level) - 1)
    blocks = placed.where(followed | F.col("opens")).select(
        "user_id", "start_time", "opens", F.coalesce("successor", "until").alias("at"),
        F.explode(F.filter(F.transform(levels, lambda level: F.struct(level.alias("level"), block(level).alias("block"))), lambda b: b["block"] % 2 == 0)).alias("b"),
    ).select("user_id", "start_time", "opens", "at", "b.*")
    counted = running(
        blocks, ["level", "block"], F.struct("at", "opens", "user_id", "start_time"), {"_seg": F.floor(F.col("at") / SEGMENT_MICROS)},
        {"n": ("sum", (~F.col("opens")).cast("long"))}, materialize=False,
    )
    return counted.where("opens").select("user_id", "start_time", "n")
