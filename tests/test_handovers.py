"""Throughput around handovers, and the repair of windows that lost late records."""

import os
import random

import brute
from helpers import by_window, close, record
from pyspark.sql import functions as F
from test_stream import Landing

from slicestat.operators.impact import before_and_after
from slicestat.operators.stats import flatten
from slicestat.operators.windows import WindowSpec
from slicestat.plans import jobs
from slicestat.streaming import handovers, service


def plain_impact(kept, final, size=60):
    """Rows for the handovers among ``kept`` records, comparing each with all downlink rates."""
    rates = [(r["key"][:3], r["t"], r["metrics"]["thrputDl_mbps"]) for r in kept if r["key"][3] == "PERF_DATA" and "thrputDl_mbps" in r["metrics"]]
    out = []
    for r in kept:
        t = r["t"]
        if r["key"][3] != "UE_MOBILITY" or r["metrics"].get("handover_count", 0) <= 0 or t + 300 + size > final:
            continue
        near = [[v for k, u, v in rates if k == r["key"][:3] and a <= u < b] for a, b in ((t - 300, t), (t, t + 300))]
        means = [(len(n), sum(n) / len(n) if n else None) for n in near]
        out.append((r["msg_id"], r["record_index"], r["metrics"]["handover_count"], *means[0], *means[1]))
    return sorted(out, key=repr)


def impact_rows(frame):
    return sorted((
        (r.msg_id, r.record_index, r.handovers, r.before_count, r.before_mean, r.after_count, r.after_mean) for r in frame.collect()), key=repr)


def same(got, expected):
    assert len(got) == len(expected)
    assert all(close(x, y) for g, e in zip(got, expected) for x, y in zip(g, e))


def landed(spark, tables):
    return brute.valid_records([r.asDict() for r in spark.read.parquet(os.path.join(tables, "slice_messages.parquet")).collect()])


def test_values_at_the_borders(spark):
    """An interval takes its first instant and not its last; several marks and keys share panes."""
    values = [("a", t, v) for v, t in enumerate([0, 4.5, 5, 9.999999, 10, 10, 14, 15, 20, 25])] + [("b", 9, 7)]
    marks = [("a", 10), ("a", 10), ("a", 15), ("a", 9.75), ("b", 9), ("c", 9), ("a", 1000)]
    time = F.timestamp_micros(F.round(F.col("t") * 1_000_000).cast("long")).alias("event_time")
    points = spark.createDataFrame([(k, float(t), float(v)) for k, t, v in values], "k string, t double, v double")
    points = points.groupBy("k", time).agg(F.count("*").alias("n"), F.sum("v").alias("total"))
    at = spark.createDataFrame([(k, float(t)) for k, t in marks], "k string, t double").select("k", time)
    got = {(r.k, r.t / 1e6): r[2:] for r in before_and_after(at, points, ["k"], 5).select(
        "k", F.unix_micros("event_time").alias("t"), "before_count", "before_mean", "after_count", "after_mean").collect()}
    assert got.keys() == set(marks)
    for (k, t), row in got.items():
        near = [[v for kk, u, v in values if kk == k and a <= u < b] for a, b in ((t - 5, t), (t, t + 5))]
        assert row == tuple(x for n in near for x in (len(n), sum(n) / len(n) if n else None))


def test_impact_of_the_landed_topic(spark, tables):
    kept, _, final = brute.stream_kept(landed(spark, tables), 60, 60, 10)
    expected = plain_impact([r for r, _ in kept], final)
    assert expected
    same(impact_rows(jobs.stream_handover_impact(spark, tables)), expected)


def test_rows_are_final_across_micro_batches_and_restarts(spark, tmp_path):
    """Reports wait for later records, and a stop between micro-batches changes nothing."""
    rng, landing, out = random.Random(5), Landing(str(tmp_path / "in")), str(tmp_path / "out")

    def run():
        topic = service.read_landed(spark, landing.folder, files_per_trigger=1)
        handovers.start_handover_impact(
            topic, out, str(tmp_path / "chk"), WindowSpec(60), 10, trigger={"availableNow": True}).awaitTermination()
        return impact_rows(handovers.read_impact(spark, out))

    seen = []
    for part in range(2):
        for batch in range(4):
            start = 1000 + 200 * (4 * part + batch)
            times = [start + rng.randrange(-150, 200) for _ in range(12)]
            landing.add(
                [record(t, {"thrputDl_mbps": rng.random()}, event="PERF_DATA", sst=str(t % 2)) for t in times]
                + [record(times[0], {"handover_count": batch}, event="UE_MOBILITY", sst=str(times[1] % 2))])
        seen.append(run())
    rows = [r.asDict() for r in spark.read.parquet(landing.folder).collect()]
    kept, late, final = brute.stream_kept(brute.valid_records(rows), 60, 60, 10)
    assert late and seen[0] and set(seen[0]) <= set(seen[1])
    same(seen[1], plain_impact([r for r, _ in kept], final))


def test_windows_that_lost_records_are_complete_again(spark, tables):
    found = landed(spark, tables)
    kept, late, final = brute.stream_kept(found, 60, 60, 10)
    rows = jobs.correct_late_windows(spark, tables).collect()
    lost = {((r.snssai_sst, r.snssai_sd, r.dnn, r.event), r.window_end): (r.lost, r.published) for r in rows}
    assert sum(n for n, _ in lost.values()) == len(late) > 0
    complete = by_window(flatten(jobs.windows_of(spark, tables, WindowSpec(60))).collect())
    assert by_window(rows) == {k: complete[k] for k in lost}
    published = {(r["key"], e) for r, e in kept if e <= final}
    assert {k for k, (_, was) in lost.items() if was} == published & lost.keys()
