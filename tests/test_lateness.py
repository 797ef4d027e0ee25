"""Records lost at each allowed lateness."""

import datetime as dt
import random

from slicestat.operators.lateness import lateness_curve
from slicestat.operators.windows import WindowSpec

SCHEMA = "event_time timestamp, kafka_ts timestamp"
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def lost(rows, lateness):
    n = 0
    for event, arrived in rows:
        seen = [e for e, a in rows if a // 60 < arrived // 60]
        n += bool(seen) and event // 60 * 60 + 60 <= max(seen) - lateness
    return n


def test_lateness_curve_matches_counting(spark):
    made = random.Random(5)
    rows = []
    for _ in range(300):
        arrived = made.randrange(3 * 86_400)
        rows.append((arrived - made.choice([0.5, 30.25, 90.0, 4_000.75]) + made.random(), arrived))
    times = [tuple(START + dt.timedelta(seconds=s) for s in row) for row in rows]
    got = {r.lateness: r.lost for r in lateness_curve(spark.createDataFrame(times, SCHEMA), WindowSpec(60)).collect()}
    assert min(got) == 0 and got[max(got)] == 0
    for lateness in range(max(got) + 2):
        if lateness in got or lateness % 97 == 0:
            step = max(k for k in got if k <= lateness)
            assert got[step] == lost(rows, lateness)
            assert lateness != step or lateness == 0 or lost(rows, lateness - 1) > got[step]


def test_lateness_curve_without_records(spark):
    (row,) = lateness_curve(spark.createDataFrame([], SCHEMA), WindowSpec(60)).collect()
    assert tuple(row) == (0, 0, 0)
