"""Bursts of failures against a plain count over all pairs."""

import random
from datetime import datetime, timedelta

from syncledger.plans.bursts import failure_bursts

SCHEMA = "user_id string, time timestamp"


def plain_bursts(rows, quiet):
    """Bursts of each user, and the others with a failure near them, from lists."""
    times = {}
    for user, time in rows:
        if time is not None:
            times.setdefault(user, []).append(time)
    found = []
    for user, own in times.items():
        own.sort()
        runs = [[own[0]]]
        for time in own[1:]:
            if time - runs[-1][-1] <= quiet:
                runs[-1].append(time)
            else:
                runs.append([time])
        for run in runs:
            others = {u for u, ts in times.items() if u != user and any(run[0] - quiet <= t <= run[-1] + quiet for t in ts)}
            found.append((user, run[0], run[-1], len(run), (run[-1] - run[0]).total_seconds(), len(others)))
    return sorted(found)


def test_bursts_equal_a_plain_count(spark):
    """Made-up failures on a coarse grid of times, so that many fall exactly on a limit."""
    rng, begin = random.Random(4), datetime(2024, 1, 1)
    rows = [(f"u{rng.randrange(25)}", begin + timedelta(minutes=10 * rng.randrange(400))) for _ in range(700)]
    rows += [(f"outage{k}", begin + timedelta(hours=30, seconds=k)) for k in range(40)] + [("u1", None), rows[0], ("U1", begin)]
    found = sorted(tuple(r) for r in failure_bursts(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == plain_bursts(rows, timedelta(minutes=30))


def test_no_failures_no_bursts(spark):
    assert failure_bursts(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = failure_bursts(spark.createDataFrame([("u", datetime(2024, 1, 1))], SCHEMA)).first()
    assert (alone["failures"], alone["duration_seconds"], alone["other_users"]) == (1, 0.0, 0)
