"""Zero-fill of empty windows, carried metric names, group TTL and user strategies."""

import os

import brute
from helpers import make_messages, record
from pyspark.sql import functions as F

from slicestat.operators import gaps
from slicestat.operators.stats import flatten, window_table
from slicestat.operators.windows import WindowSpec
from slicestat.plans import jobs
from slicestat.sources.records import valid_records


def table(spark, recs, spec):
    return window_table(valid_records(make_messages(spark, recs)), spec)


def test_gaps_between_and_after_windows_have_no_statistics(spark):
    spec = WindowSpec(45)
    recs = [record(1330), record(1500, {"speed": 4.0, "note": "text"})]
    rows = flatten(gaps.zero_fill(table(spark, recs, spec), spec, as_of=1630)).orderBy("window_end").collect()
    assert [(r.window_end, r.sample_count, r.metric, r["count"]) for r in rows] == [
        (1350, 1, "active_ues", 1), (1395, 0, "active_ues", 0), (1440, 0, "active_ues", 0), (1485, 0, "active_ues", 0),
        (1530, 1, "speed", 1), (1575, 0, "speed", 0), (1620, 0, "speed", 0)]
    assert {(r.mean, r.min, r.max, r.std) for r in rows if not r.sample_count} == {(None,) * 4}


def test_skip_emits_nothing_and_no_fill_before_first_record(spark):
    spec = WindowSpec(10)
    w = table(spark, [record(25)], spec)
    assert [r.window_end for r in gaps.zero_fill(w, spec, as_of=40).collect()] == [30, 40]
    assert w.count() == 1


def test_metric_names_carried_from_latest_window(spark):
    spec = WindowSpec(10)
    w = table(spark, [record(5, {"x": 1.0, "y": 2.0}), record(25, {"y": 3.0})], spec)
    g = gaps.gap_windows(w, spec, F.lit(40)).orderBy("window_end").collect()
    assert [(r.window_end, r.source_window_end, r.metric_names) for r in g] == [
        (20, 10, ["x", "y"]), (40, 30, ["y"])
    ]


def test_ttl_limits_fill(spark):
    spec = WindowSpec(10)
    w = table(spark, [record(5)], spec)
    ends = sorted(r.window_end for r in gaps.zero_fill(w, spec, as_of=60, ttl=20).collect())
    assert ends == [10, 20, 30]
    w = table(spark, [record(5), record(55)], spec)
    ends = sorted(r.window_end for r in gaps.zero_fill(w, spec, as_of=90, ttl=20).collect())
    assert ends == [10, 20, 30, 60, 70, 80]


def test_fill_without_metrics_gives_null_metric_row(spark):
    spec = WindowSpec(10)
    w = table(spark, [record(5, {"label": "x"})], spec)
    rows = flatten(gaps.zero_fill(w, spec, as_of=20)).where("sample_count = 0").collect()
    assert len(rows) == 1 and rows[0].metric is None and rows[0]["count"] is None


def test_long_gap_is_chunked(spark):
    spec = WindowSpec(1)
    w = table(spark, [record(0), record(5000)], spec)
    fills = gaps.zero_fill(w, spec).where("sample_count = 0")
    assert fills.count() == 4999
    assert fills.agg(F.min("window_end"), F.max("window_end")).first() == (2, 5000)


def test_custom_strategy(spark):
    spec = WindowSpec(10)
    w = table(spark, [record(5, event="PERF_DATA"), record(6, event="UE_MOBILITY")], spec)
    out = gaps.custom_fill(w, spec, gaps.perf_data_fill, as_of=20).where("sample_count = 0").collect()
    got = {r.event: sorted(r.metrics) for r in out}
    assert got == {"PERF_DATA": ["active_ues"], "UE_MOBILITY": []}


def test_expired_groups(spark):
    recs = valid_records(make_messages(spark, [record(0), record(10), record(5000), record(5001, event="X"),
                                               record(9000, event="X")]))
    rows = sorted(tuple(r)[3:] for r in gaps.expired_groups(recs, 3600).collect())
    assert rows == [("NETWORK_PERFORMANCE", 10, 3610, 5000), ("NETWORK_PERFORMANCE", 5000, 8600, None), ("X", 5001, 8601, 9000)]


def test_expired_groups_reads_records_once(spark):
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda event: read.add(1) or event)
    recs = valid_records(make_messages(spark, [record(0), record(5000)])).where(count("event").isNotNull())
    assert gaps.expired_groups(recs, 3600).count() == 1
    assert read.value == 2


def _filled(rows):
    out = {}
    for r in rows:
        if r.sample_count == 0:
            out.setdefault(((r.snssai_sst, r.snssai_sd, r.dnn, r.event), r.window_end), []).append(r.metric)
    return {k: sorted(m for m in v if m is not None) for k, v in out.items()}


def test_fill_jobs_match_plain_python(spark, tables):
    raw = [r.asDict() for r in spark.read.parquet(os.path.join(tables, "slice_messages.parquet")).collect()]
    recs = brute.valid_records(raw)
    for job, size, slide, ttl in [
        ("zero_fill_windows", 60, 60, None),
        ("group_ttl_fill", 60, 60, 3600),
        ("sliding_zero_fill_windows", 300, 60, None),
    ]:
        stats = brute.window_stats(recs, size, slide)
        expected = brute.zero_fill(stats, slide, ttl, size, brute.last_seen(recs, size, slide))
        got = _filled(getattr(jobs, job)(spark, tables).collect())
        assert {k: v[1] for k, v in expected.items()} == got, job
    kept = jobs.zero_fill_windows(spark, tables).where("sample_count > 0")
    assert kept.exceptAll(jobs.tumbling_windows(spark, tables)).count() == 0


def test_python_strategy(spark):
    spec = WindowSpec(10)
    w = table(spark, [record(5, event="PERF_DATA"), record(6, event="UE_MOBILITY")], spec)

    def only_mobility(batches):
        import pandas as pd

        for pdf in batches:
            keep = pdf[pdf["tags"].map(lambda t: t["event"] == "UE_MOBILITY")]
            out = pd.DataFrame({
                "snssai_sst": keep["tags"].map(lambda t: t["snssai_sst"]),
                "snssai_sd": keep["tags"].map(lambda t: t["snssai_sd"]),
                "dnn": keep["tags"].map(lambda t: t["dnn"]),
                "event": keep["tags"].map(lambda t: t["event"]),
                "window_start": keep["window_start"],
                "window_end": keep["window_end"],
                "window_duration_seconds": keep["window_duration_seconds"],
                "sample_count": 0,
                "metrics": [{} for _ in range(len(keep))],
            })
            yield out

    out = gaps.custom_fill(w, spec, gaps.python_strategy(only_mobility), as_of=30).where("sample_count = 0")
    assert sorted((r.event, r.window_end) for r in out.collect()) == [("UE_MOBILITY", 20), ("UE_MOBILITY", 30)]
