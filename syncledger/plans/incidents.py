"""Periods in which a service had a problem, found where its hourly error count changes level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.operators.extract import link_records
from syncledger.session import materialize

ROUNDING = 1e-9
LEVELS = "log_group string, hour timestamp, start_time timestamp, end_time timestamp, level double"


def level_stretches(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into the consecutive stretches ``(start, end)`` that describe it best.

    The squared differences of all counts from their stretch's mean, plus a penalty of 2 V ln(n) for
    each stretch (V the variance of all n counts), sum to the least. Of equally good cuts the one
    with the fewest stretches is taken, then the one whose first differing stretch ends earlier.
    The best cut of every tail is worked out from the best cuts of shorter ones: n * n steps of numpy.
    """
    x = np.asarray(counts, dtype=np.float64)
    n = len(x)
    penalty = 2 * x.var() * math.log(n) if n else 0.0
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    near = ROUNDING * (1 + squares[-1])
    cost, pieces, ends = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for start in range(n - 1, -1, -1):
        length = np.arange(1, n - start + 1)
        spread = squares[start + 1 :] - squares[start] - (sums[start + 1 :] - sums[start]) ** 2 / length
        total = spread + penalty + cost[start + 1 :]
        best = np.flatnonzero(total <= total.min() + near)
        fewest = best[np.argmin(pieces[start + 1 :][best])]
        cost[start], pieces[start], ends[start] = total[fewest], 1 + pieces[start + 1 + fewest], start + 1 + fewest
    found, start = [], 0
    while start < n:
        found.append((start, int(ends[start])))
        start = int(ends[start])
    return found


def error_incidents(entries: DataFrame, least_rise: int = 2) -> DataFrame:
    """Stretches of hours in which a log group had at least ``least_rise`` times its usual errors.

    ``entries`` has the columns of an entry and ``log_group``; rows without a time are left out. A
    group's series has every UTC hour from its first to its last entry, quiet ones included; its
    length grows with the time covered, not with the logs, and a task handles one series. Each
    row gives an incident's begin and end (NULL if it lasts to the end of the logs), its errors,
    their number per hour, and the sync failures and users in it. Neighbouring incidents of
    different level stay apart.
    """
    hour = F.date_trunc("hour", "time").alias("hour")
    timed = entries.where(F.col("time").isNotNull())
    records = link_records(timed, "exact", "es", keep=("log_group",))
    kinds = [F.count(F.when(F.col("kind") == kind, F.lit(1))).alias(name) for kind, name in (("e", "errors"), ("s", "sync_errors"))]
    hourly = materialize(records.groupBy("log_group", hour, "user_id").agg(*kinds))
    ends = timed.groupBy("log_group").agg(F.date_trunc("hour", F.min("time")).alias("first"), F.date_trunc("hour", F.max("time")).alias("last"))

    def rises(series: pd.DataFrame) -> pd.DataFrame:
        """The hours of a group's incidents, each with the begin, end and level of its stretch."""
        first, last = series["first"].iloc[0], series["last"].iloc[0]
        hours = pd.date_range(first, last, freq="h")
        counts = np.zeros(len(hours), np.int64)
        with_errors = series.dropna(subset=["hour"])
        at = ((with_errors["hour"] - first) // pd.Timedelta(hours=1)).astype(int)
        counts[at.to_numpy()] = with_errors["errors"].astype(np.int64)
        rows = []
        for start, end in level_stretches(counts):
            errors = int(counts[start:end].sum())
            if errors and errors * len(counts) >= least_rise * int(counts.sum()) * (end - start):
                until = None if end == len(counts) else hours[end]
                rows += [(series["log_group"].iloc[0], h, hours[start], until, errors / (end - start)) for h in hours[start:end]]
        return pd.DataFrame(rows, columns=["log_group", "hour", "start_time", "end_time", "level"])

    series = ends.join(hourly.groupBy("log_group", "hour").agg(F.sum("errors").alias("errors")), "log_group", "left")
    risen = series.groupBy("log_group").applyInPandas(rises, LEVELS)
    return risen.join(hourly, ["log_group", "hour"]).groupBy("log_group", "start_time").agg(
        F.first("end_time").alias("end_time"), F.sum("errors").alias("errors"), F.first("level").alias("level"),
        F.sum("sync_errors").alias("sync_errors"), F.count_distinct("user_id").alias("users"),
    )
