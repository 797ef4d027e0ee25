"""Sessions, percentiles, totals, the busiest slices and as-of joins against plain Python."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import brute
import pytest
from helpers import close, make_messages, record
from pyspark.sql import functions as F

from slicestat.operators import context, percentiles, sessions, totals
from slicestat.operators.stats import flatten, window_table
from slicestat.operators.windows import WindowSpec
from slicestat.plans import jobs
from slicestat.sources.records import valid_records


@pytest.fixture(scope="module")
def known(spark, tables):
    raw = [r.asDict() for r in spark.read.parquet(os.path.join(tables, "slice_messages.parquet")).collect()]
    return brute.valid_records(raw)


def plain_sessions(found, gap):
    """[(slice, first, last, samples, events)] of (slice, time, event) rows."""
    out, by_slice = [], defaultdict(list)
    for key, t, event in found:
        by_slice[key].append((t, event))
    for key, rows in by_slice.items():
        last = None
        for t, event in sorted(rows):
            if last is None or t - last > gap:
                out.append([key, t, t, 0, set()])
            last = out[-1][2] = t
            out[-1][3] += 1
            out[-1][4].add(event)
    return sorted((k, a, b, n, sorted(e)) for k, a, b, n, e in out)


def session_rows(frame):
    micros = lambda t: F.unix_micros(t)
    return sorted(
        (tuple(r[:3]), r.a / 1e6, r.b / 1e6, r.samples, r.events)
        for r in frame.select(*sessions.SLICE, micros("session_start").alias("a"), micros("session_end").alias("b"), "samples", "events").collect())


def test_sessions_in_any_order_of_arrival(spark):
    times = [100, 150.5, 160, 220, 280.25, 341, 341, 500, 440.5, 1000, 1060, 1120.5]
    recs = [record(t, event=e, sst=s) for t in times for e, s in (("B", "1"), ("A", "1"), ("", "2"))][:-1]
    made = lambda part: sessions.as_sessions(valid_records(make_messages(spark, part)), 60)
    expected = plain_sessions([((r["tags"]["snssai_sst"], "0000a5", "factory"), r["timestamp"], r["event"]) for r in recs], 60)
    assert session_rows(sessions.join_sessions(made(recs), 60)) == expected
    table = made(recs[:0])
    for part in (recs[20:], recs[::2][:10], recs[1::2][:10]):
        table = sessions.join_sessions(table.unionByName(made(part)), 60)
    assert session_rows(table) == expected


def test_session_job(spark, tables, known):
    expected = plain_sessions([(r["key"][:3], r["t"], r["key"][3]) for r in known], 3600)
    got = session_rows(jobs.stream_slice_sessions(spark, tables))
    assert [(k, n, e) for k, _, _, n, e in got] == [(k, n, e) for k, _, _, n, e in expected]
    assert all(abs(a - c) < 1e-5 and abs(b - d) < 1e-5 for (_, a, b, *_), (_, c, d, *_) in zip(got, expected))


def test_percentiles_are_near_in_rank(spark, tables, known):
    values = defaultdict(list)
    for r in known:
        for size in (3600, 86400):
            for metric, v in r["metrics"].items():
                values[r["key"], (math.floor(r["t"] / size) + 1) * size, size, metric].append(v)
    rows = jobs.metric_percentiles(spark, tables).collect()
    assert len(rows) == len(values)
    for r in rows:
        own = values[(r.snssai_sst, r.snssai_sd, r.dnn, r.event), r.window_end, r.window_duration_seconds, r.metric]
        assert r["count"] == len(own) and r.p50 <= r.p95 <= r.p99
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in own and sum(x < v for x in own) <= (p + 0.01) * len(own) and sum(x <= v for x in own) >= (p - 0.01) * len(own)


def test_merged_summaries_of_many_values(spark):
    """Ranks stay within a hundredth when 400,000 values are merged from a thousand minutes."""
    rows = spark.range(400_000).select(
        *[F.lit("x").alias(k) for k in ("snssai_sst", "snssai_sd", "dnn", "event")],
        F.timestamp_seconds(F.col("id") % 60_000).alias("event_time"),
        F.create_map(F.lit("m"), F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("double")).alias("metrics"))
    (r,) = percentiles.percentiles(percentiles.merged_summaries(percentiles.metric_summaries(rows), 86400), 86400).collect()
    assert r["count"] == 400_000
    for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
        assert abs(v / 1_000_000 - p) < 0.01


def test_totals_equal_grouping_by_each_subset(spark, tables):
    recs = jobs.records(spark, tables).persist()
    spec, key = WindowSpec(86400), ["snssai_sst", "snssai_sd", "dnn", "event"]
    read = lambda frame: {(tuple(r[k] for k in key), r.window_end, r.metric): r for r in frame.collect()}
    got, expected = read(flatten(totals.slice_totals(recs, spec))), {}
    for n in range(5):
        for subset in combinations(key, n):
            own = flatten(window_table(recs, spec, list(subset)), list(subset))
            expected |= read(own.select("*", *[F.lit(None).cast("string").alias(k) for k in key if k not in subset]))
    assert got.keys() == expected.keys()
    for k, r in got.items():
        e = expected[k]
        assert (r.sample_count, r["count"], r.min, r.max) == (e.sample_count, e["count"], e.min, e.max)
        assert close(r.mean, e.mean) and close(r.std, e.std, 1e-7)
    recs.unpersist()


def test_busiest_slices(spark, tables, known):
    hours = defaultdict(Counter)
    for r in known:
        hours[(math.floor(r["t"] / 3600) + 1) * 3600][r["key"][:3]] += 1
    expected = [
        (end, rank, *key, n, n / sum(counts.values()))
        for end, counts in hours.items() for rank, (key, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10], 1)]
    rows = jobs.busiest_slices(spark, tables).drop("window_start").collect()
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_latest_report_before_each_record(spark):
    """Ties, repeats, groups without reports, and stretches of time without any."""
    at = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc)
    reports = [("a", 10, 1, 1.0), ("a", 10, 2, 2.0), ("a", 10, 0, 3.0), ("a", 47, 0, 4.0), ("b", 500, 0, 5.0), ("a", 47.5, 0, 6.0)]
    records = [("a", 5), ("a", 10), ("a", 10), ("a", 46), ("a", 47), ("a", 999), ("b", 499), ("b", 500), ("b", 90_000), ("c", 7)]
    r = spark.createDataFrame([(k, at(t), o, v) for k, t, o, v in reports], "k string, event_time timestamp, o int, v double")
    q = spark.createDataFrame([(k, at(t), 1) for k, t in records], "k string, event_time timestamp, latest_n int")
    for stretch in (7, 30, 1_000_000):
        rows = context.latest_before(q, r, ["k"], ["o"], F.col("v"), stretch).select("k", F.unix_seconds("event_time"), "latest").collect()
        expected = []
        for k, t in records:
            earlier = [(rt, o, v) for rk, rt, o, v in reports if rk == k and rt <= t]
            expected.append((k, t, max(earlier)[2] if earlier else None))
        assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_load_beside_quality(spark):
    recs = [
        record(50, {"gnb_load_pct": 70}), record(60, {"qos_flow_retain_pct": 9.5, "x": 1}, event="QOS_SUSTAINABILITY"),
        record(61, {"x": 1}, event="QOS_SUSTAINABILITY"), record(59, {"gnb_load_pct": 20}, sst="other"), record(60.5, {"gnb_load_pct": 99})]
    folder = jobs.run_folder(spark, "test")
    make_messages(spark, recs).write.parquet(f"{folder}/slice_messages.parquet")
    (r,) = jobs.qos_with_load(spark, folder).collect()
    assert (r.msg_id, r.qos_flow_retain_pct, r.gnb_load_pct, r.load_time.second) == (1, 9.5, 70.0, 50)
