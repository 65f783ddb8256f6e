"""Users whose history follows a rule given as a regular expression over its events."""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import order_key
from syncledger.operators.automaton import Automaton
from syncledger.operators.ordered import time_segments
from syncledger.session import materialize

EVENTS = "FOR"
DEFAULT_RULES = '{"failure_then_overdraft": "FO", "repeated_failures": "F[^R]*F[^R]*F[^R]*O"}'
MATCHES = "rule string, user_id string, last long, start_time timestamp, end_time timestamp, events long"


def history_events(transactions: DataFrame, sync_errors: DataFrame) -> DataFrame:
    """``user_id, at, time, event``: sync failures (F), transactions into overdraft (O) and other transactions (R)."""
    known = transactions.where("user_id IS NOT NULL AND new_balance IS NOT NULL")
    overdraft = F.when(F.col("new_balance") < 0, F.lit("O")).otherwise(F.lit("R"))
    parts = [
        rows.select("user_id", F.struct(order_key().alias("entry"), F.lit(rank).alias("rank")).alias("at"), "time", "source_file", event.alias("event"))
        for rank, rows, event in ((0, known, overdraft), (1, sync_errors, F.lit("F")))
    ]
    return parts[0].unionByName(parts[1])


def history_pattern_matches(transactions: DataFrame, sync_errors: DataFrame, rules: str = DEFAULT_RULES) -> DataFrame:
    """Stretches of a user's history that fit a rule.

    ``rules`` is JSON: names and regular expressions over the letters of ``history_events``. The
    first match is the stretch that ends first, and the longest with that end; the next one is
    sought behind it. Returns ``rule, user_id, match`` (1 for the first), ``start_time, end_time`` and ``events``.

    A history is cut in time segments, which are summed up side by side; only those summaries,
    small tables of states, meet per user. They tell which runs enter each segment, and the
    segments are then read again, side by side, for their matches.
    """
    automata = {name: Automaton(expression, EVENTS) for name, expression in json.loads(rules).items()}
    segments = time_segments()
    events = history_events(transactions, sync_errors).select("user_id", "at", "time", "event", F.struct(*[c.alias(n) for n, c in segments.items()]).alias("segment"))
    # the places of events are their numbers within the segment; a history's are made of both
    pieces = materialize(events.groupBy("user_id", "segment").agg(F.array_sort(F.collect_list(F.struct("at", "event", "time"))).alias("rows")).select(
        "user_id", "segment", F.array_join(F.transform("rows", lambda r: r["event"]), "").alias("events"), F.transform("rows", lambda r: F.unix_micros(r["time"])).alias("times"),
    ))

    def placed(first: int, times: list) -> list[tuple]:
        return [(first + k, time) for k, time in enumerate(times)]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["events"].to_pylist(), batch["times"].to_pylist(), strict=True)
            sums = [pickle.dumps([a.summary(events, placed(0, times)) for a in automata.values()]) for events, times in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["user_id"], batch["segment"], pa.array([len(e) for e in batch["events"].to_pylist()], pa.int64()), pa.array(sums, pa.binary())],
                ["user_id", "segment", "n", "summary"],
            )

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs that enter each segment of a user, and the number of events before it."""
        for batch in batches:
            entries = []
            for user, sums in zip(batch["user_id"].to_pylist(), batch["sums"].to_pylist(), strict=True):
                first, runs = 0, [{} for _ in automata]
                for part in sums:
                    entries.append((user, part["segment"], first, pickle.dumps(runs)))
                    moved = [
                        [(end, {s: p and (p[0] + first, p[1]) for s, p in left.items()}) for end, left in summary]
                        for summary in pickle.loads(part["summary"])
                    ]
                    runs = [a.follow(r, summary) for a, r, summary in zip(automata.values(), runs, moved, strict=True)]
                    first += part["n"]
            columns = list(zip(*entries, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], segment_type), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                ["user_id", "segment", "first", "runs"],
            )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                places = placed(row["first"], row["times"])
                for (rule, automaton), runs in zip(automata.items(), pickle.loads(row["runs"]), strict=True):
                    for start, end in automaton.advance(runs, row["events"], places)[0]:
                        last, time = places[end]
                        found.append((rule, row["user_id"], last, start[1], time, last - start[0] + 1))
            columns = list(zip(*found, strict=True)) or [[]] * 6
            types = (pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.timestamp("us", "UTC"), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in MATCHES.split(", ")])

    segment_type = pa.struct([("_seg_untimed", pa.bool_()), ("_seg_bucket", pa.int64()), ("_seg_file", pa.string())])
    segment = pieces.schema["segment"].dataType.simpleString()
    summed = pieces.mapInArrow(sum_up, f"user_id string, segment {segment}, n long, summary binary")
    entered = summed.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("segment", "n", "summary"))).alias("sums")).mapInArrow(
        enter, f"user_id string, segment {segment}, first long, runs binary"
    )
    found = pieces.join(entered, ["user_id", "segment"]).select("user_id", "events", "times", "first", "runs").mapInArrow(match, MATCHES)
    # a user's matches are few next to the events behind them
    numbered = found.groupBy("rule", "user_id").agg(F.array_sort(F.collect_list(F.struct("last", "start_time", "end_time", "events"))).alias("matches"))
    return numbered.select("rule", "user_id", F.posexplode("matches").alias("k", "m")).select(
        "rule", "user_id", (F.col("k") + 1).cast("long").alias("match"), "m.start_time", "m.end_time", "m.events"
    )
