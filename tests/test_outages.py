"""Alerts on unresolved failures: any order of arrival gives the outages of all events at once. All events are made up."""

import os
import random
from datetime import datetime, timedelta

from syncledger.streaming import jobs, outages
from syncledger.streaming.events import event_entries

BEGIN = datetime(2030, 1, 1)


def event(n, minute, request, user, failed, paid="5", log="f"):
    body = (
        f"ERROR\tBalances are not in sync {{ userId: '{user}', subscriptionBalance: -1, paymentBalance: 2 }}" if failed
        else f"INFO\tStart {{ id: 't{n}', userId: '{user}', newBalance: 5, paymentBalance: {paid} }}"
    )
    time = BEGIN + timedelta(minutes=minute)
    return (f"{n:05d}", log, "s", time, time, f"2030-01-01T00:00:00.000Z\t{request}\t{body}")


def plain_alerts(events, wait=60):
    """Per user, walk through all events in order."""
    latest, found = max(e[3] for e in events), set()
    rows = [(e[3], e[0], "ERROR" in e[5], e[5].split("\t")[1], e[5].split("userId: '")[1].split("'")[0], "paymentBalance: 5" in e[5]) for e in events]
    failed = {(user, request) for _, _, bad, request, user, _ in rows if bad}
    for user in {r[4] for r in rows}:
        open_since, count = None, 0
        for time, _, bad, request, _, agree in [*sorted(r for r in rows if r[4] == user), (latest, None, None, None, None, None)]:
            if bad:
                open_since, count = open_since or time, count + 1
            elif open_since and (bad is None or agree and (user, request) not in failed):
                if time - open_since >= timedelta(minutes=wait):
                    found.add((user, open_since, open_since + timedelta(minutes=wait), None if bad is None else time, count))
                open_since, count = None, 0
    return found


def deliver(spark, events, table, folder, checkpoints):
    entries = event_entries(spark.createDataFrame(events, jobs.EVENTS)).selectExpr("*", "to_date(time) AS day")
    entries.write.mode("append").partitionBy("day").parquet(table)
    for query in outages.maintain_outages(jobs.read_entry_stream(spark, table), folder, checkpoints):
        query.awaitTermination()


def test_late_events_change_and_withdraw_alerts(spark, scratch):
    rng = random.Random(7)
    mixed = [event(100 + n, rng.randrange(1500), f"r{rng.randrange(150)}", f"u{rng.randrange(12)}", rng.random() < 0.4, rng.choice("556")) for n in range(400)]
    batches = [
        [event(1, 0, "a", "ann", True), event(2, 90, "b", "bob", False)],
        [event(3, 30, "c", "ann", False), *mixed[:200]],  # ann was in sync again after half an hour
        [event(4, 20, "c", "ann", True), *mixed[200:]],  # no: that request failed too
    ]
    table, folder, checkpoints = (os.path.join(scratch, n) for n in ("entries", "outages", "ckpt"))
    so_far, ann = [], []
    for events in batches:
        so_far += events
        deliver(spark, events, table, folder, checkpoints)
        found = [tuple(r) for r in outages.unresolved_failures(spark, folder).collect()]
        assert set(found) == plain_alerts(so_far) and len(found) == len(set(found))
        ann.append([r["change"] for r in outages.publish_alerts(spark, folder).collect() if r["user_id"] == "ann"])
        assert outages.publish_alerts(spark, folder).count() == 0
    assert ann == [[1], [-1], [1]]
