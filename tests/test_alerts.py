"""Alerts about metrics that leave their usual level."""

import math
import os
import statistics
from collections import defaultdict

import brute
from helpers import close, make_messages, record

from slicestat.operators.alerts import level_alerts
from slicestat.operators.stats import window_stats
from slicestat.operators.windows import WindowSpec
from slicestat.plans import jobs
from slicestat.sources.records import valid_records


def plain_alerts(found, size, reach, least):
    """{(key, window_end, metric): (usual count, score)} straight from the values."""
    values = defaultdict(list)
    for r in found:
        for metric, value in r["metrics"].items():
            values[r["key"], metric].append((r["t"], value))
    out = {}
    for (key, metric), rows in values.items():
        for end in {(math.floor(t / size) + 1) * size for t, _ in rows}:
            own = [v for t, v in rows if end - size <= t < end]
            usual = [v for t, v in rows if end - size - reach <= t < end - size]
            if len(usual) >= least and min(usual) < max(usual):
                score = (statistics.fmean(own) - statistics.fmean(usual)) / (statistics.stdev(usual) / math.sqrt(len(own)))
                if abs(score) > 3:
                    out[key, end, metric] = (len(usual), score)
    return out


def scores(alerts):
    return {((r.snssai_sst, r.snssai_sd, r.dnn, r.event), r.window_end, r.metric): (r.usual_count, r.score) for r in alerts.collect()}


def same(got, expected):
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and close(got[k][1], expected[k][1], 1e-6) for k in got)


def test_alerts_of_the_landed_topic(spark, tables):
    raw = [r.asDict() for r in spark.read.parquet(os.path.join(tables, "slice_messages.parquet")).collect()]
    found = brute.valid_records(raw)
    same(scores(jobs.slice_metric_alerts(spark, tables)), plain_alerts(found, 3600, 86400, 30))
    # Few values are enough here, so that many windows are judged.
    hours = jobs.hourly_slice_windows(spark, tables)
    expected = plain_alerts(found, 3600, 7200, 3)
    assert expected
    same(scores(level_alerts(hours, 3600, 7200, least=3)), expected)


def test_level_shift_of_large_values(spark):
    """A jump is found whatever constant is added; equal values and too few of them give no alert."""
    level = [float(i % 3) for i in range(40)]
    windows = {}
    for shift in (0.0, 1e6):
        rows = [record(10 * i, {"x": shift + v, "flat": 5.0}) for i, v in enumerate(level)]
        rows += [record(405, {"x": shift + 9, "flat": 6.0}), record(505, {"x": shift + 1}), record(5, {"x": 1.0}, sst="new"), record(405, {"x": 99.0}, sst="new")]
        flat = window_stats(valid_records(make_messages(spark, rows)), WindowSpec(100))
        windows[shift] = scores(level_alerts(flat, 100, 400))
    assert [(k[1], k[2]) for k in windows[0.0]] == [(500, "x")]
    same(windows[1e6], windows[0.0])
