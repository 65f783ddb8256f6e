"""Rules over histories against Python's own expressions tried on every stretch."""

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from syncledger.operators.automaton import Automaton
from syncledger.plans.history_rules import history_pattern_matches

RULES = ["FO", "F[^R]*F[^R]*F[^R]*O", "(F|OR?)+O{2,3}", "F.*?F", "R?", "O(FR|RF){1,2}|RRR", "[F-O]O+R", "F{3}"]


def plain_matches(expression, events):
    """Every match as (first, last): the earliest end, then the longest stretch, then on behind it."""
    found, begin = [], 0
    while True:
        ends = ((end, start) for end in range(begin + 1, len(events) + 1) for start in range(begin, end))
        hit = next(((start, end - 1) for end, start in ends if re.fullmatch(expression, events[start:end])), None)
        if hit is None:
            return found
        found.append(hit)
        begin = hit[1] + 1


@pytest.mark.parametrize("expression", RULES)
def test_pieces_put_together_match_as_the_whole(expression):
    rng, automaton = random.Random(1), Automaton(expression, "FOR")
    for _ in range(150):
        events = "".join(rng.choices("FOR", k=rng.randint(0, 30)))
        expected = plain_matches(expression, events)
        runs, found, first = {}, [], 0
        while first < len(events):
            last = first + rng.randint(1, 9)
            piece, places = events[first:last], [(k,) for k in range(first, min(last, len(events)))]
            matches, left = automaton.advance(runs, piece, places)
            found += [(start[0], first + end) for start, end in matches]
            runs = automaton.follow(runs, automaton.summary(piece, places))
            assert runs == left
            first = last
        assert found == expected


def test_rules_outside_the_language_are_refused():
    with pytest.raises(ValueError):
        Automaton(r"F\b", "FOR")


def test_matches_of_histories(spark):
    rng = random.Random(2)
    transactions, failures, histories = [], [], {}
    for user in ["busy", *(f"u{k}" for k in range(25))]:
        events = "".join(rng.choices("FFOOR", k=400 if user == "busy" else rng.randint(1, 12)))
        times = [datetime(2024, 1, 1) + timedelta(minutes=rng.randint(0, 4_000)) for _ in events]
        times = sorted(times)[: len(events) - 2] + [None] * min(2, len(events))  # entries without a time come last
        histories[user] = (events, times)
        for k, (event, time) in enumerate(zip(events, times)):
            if event == "F":
                failures.append((user, time, "f", k))
            else:
                transactions.append((user, Decimal(-1 if event == "O" else 0), time, "f", k))
    transactions += [(None, Decimal(1), None, "f", 1), ("busy", None, datetime(2024, 1, 1), "f", 2)]
    expected = set()
    rules = {"failure_then_overdraft": "FO", "repeated_failures": "F[^R]*F[^R]*F[^R]*O"}
    for user, (events, times) in histories.items():
        for rule, expression in rules.items():
            for n, (a, b) in enumerate(plain_matches(expression, events), 1):
                expected.add((rule, user, n, times[a], times[b], b - a + 1))
    where = "time timestamp, source_file string, entry_index int"
    found = history_pattern_matches(
        spark.createDataFrame(transactions, f"user_id string, new_balance decimal(20,6), {where}"),
        spark.createDataFrame(failures, f"user_id string, {where}"),
    ).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 60
