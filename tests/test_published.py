"""Decoding, deduplicating and auditing the published window topic."""

import datetime as dt
import json

from helpers import by_window, close
from pyspark.sql import Window
from pyspark.sql import functions as F

from slicestat.operators import policy, stats
from slicestat.operators.stats import KEY
from slicestat.operators.windows import WindowSpec
from slicestat.plans import jobs
from slicestat.plans.history import merge_windows
from slicestat.sources import published as pub

SCHEMA = "msg_id bigint, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary"


def msg(sst, end, count, metrics, **tags):
    t = {"snssai_sst": sst, "snssai_sd": "000001", "dnn": "internet", "event": "PERF_DATA"}
    t.update(tags)
    t = {k: v for k, v in t.items() if v is not None}
    return {"tags": t, "window_start": end - 60, "window_end": end, "window_duration_seconds": 60,
            "sample_count": count, "metrics": metrics}


def frame(spark, docs):
    rows = []
    for i, (part, off, minute, doc) in enumerate(docs):
        value = doc if isinstance(doc, bytes) else json.dumps(doc).encode()
        rows.append((i, "network.data.processed", part, off, dt.datetime(2026, 3, 1, 0, minute), value))
    return spark.createDataFrame(rows, SCHEMA)


STATS = {"ul": {"mean": 1.0, "min": 1.0, "max": 1.0, "std": 0.0, "count": 1}}


def test_consume_latest_and_conflicts(spark):
    # Published messages made up for the test: a re-sent copy, a copy with one sample less,
    # an empty window, a redacted one and a payload that is not an object.
    a = msg("1", 60, 2, STATS)
    a_resent = json.dumps(a, indent=2, sort_keys=True).encode()
    a_short = msg("1", 60, 1, STATS)
    empty = msg("2", 60, 0, {})
    redacted = msg("3", 120, 1, {"ul": {"mean": None, "min": None, "max": None, "std": None, "count": None}},
                   dnn="[REDACTED]", snssai_sd=None)
    df = frame(spark, [(0, 1, 1, a), (0, 2, 2, a_resent), (1, 1, 2, a_short), (0, 3, 3, empty), (0, 4, 4, redacted),
                       (0, 5, 5, b"[1, 2]")])
    flat = pub.consume_published_windows(df).collect()
    assert len(flat) == 5
    e = [r for r in flat if r.snssai_sst == "2"][0]
    assert e.metric is None and e.sample_count == 0
    r3 = [r for r in flat if r.snssai_sst == "3"][0]
    assert r3.snssai_sd is None and r3.dnn == "[REDACTED]" and r3.mean is None
    latest = {r.snssai_sst: r for r in pub.latest_published_windows(df).collect()}
    assert latest["1"].msg_id == 2 and latest["1"].sample_count == 1
    (c,) = pub.conflicting_published_windows(df).collect()
    assert (c.snssai_sst, c.copies, c.variants, c.min_sample_count, c.max_sample_count) == ("1", 3, 2, 1, 2)


def test_merge_replaces_recomputed_windows(spark):
    cols = ("snssai_sst string, snssai_sd string, dnn string, event string, window_start bigint, window_end bigint, "
            "window_duration_seconds bigint, sample_count bigint, metric string, mean double, min double, "
            "max double, std double, count bigint")
    hist = spark.createDataFrame(
        [("1", None, "x", "E", 0, 60, 60, 1, "ul", 1.0, 1.0, 1.0, 0.0, 1),
         ("1", None, "x", "E", 0, 60, 60, 1, "dl", 1.0, 1.0, 1.0, 0.0, 1),
         ("1", "a", "x", "E", 60, 120, 60, 1, "ul", 1.0, 1.0, 1.0, 0.0, 1)], cols)
    new = spark.createDataFrame([("1", None, "x", "E", 0, 60, 60, 2, "ul", 2.0, 2.0, 2.0, 0.0, 2)], cols)
    out = sorted((r.window_end, r.metric, r.origin) for r in merge_windows(hist, new).collect())
    assert out == [(60, "ul", "recomputed"), (120, "ul", "history")]
    again = merge_windows(merge_windows(hist, new).drop("origin"), new)
    assert sorted((r.window_end, r.metric, r.origin) for r in again.collect()) == out


def test_window_drift(spark):
    cols = ("snssai_sst string, snssai_sd string, dnn string, event string, window_start bigint, window_end bigint, "
            "window_duration_seconds bigint, sample_count bigint, metric string, mean double, min double, "
            "max double, std double, count bigint")
    published = spark.createDataFrame(
        [("1", "a", "x", "E", 0, 60, 60, 2, "ul", 1.0, 1.0, 1.0, 0.0, 2),
         ("1", "a", "x", "E", 0, 60, 60, 2, "dl", 5.0, 5.0, 5.0, 0.0, 2),
         ("1", None, "x", "E", 60, 120, 60, 1, None, None, None, None, None, None),
         ("9", "a", "x", "E", 0, 60, 60, 1, "ul", 1.0, 1.0, 1.0, 0.0, 1)], cols)
    recomputed = spark.createDataFrame(
        [("1", "a", "x", "E", 0, 60, 60, 2, "ul", 1.0 + 1e-12, 1.0, 1.0, 0.0, 2),
         ("1", "a", "x", "E", 0, 60, 60, 2, "dl", 6.0, 5.0, 7.0, 1.4, 2),
         ("1", None, "x", "E", 60, 120, 60, 1, None, None, None, None, None, None),
         ("2", "a", "x", "E", 0, 60, 60, 1, "ul", 1.0, 1.0, 1.0, 0.0, 1)], cols)
    got = {(r.snssai_sst, r.window_end, r.metric): r.status for r in pub.window_drift(published, recomputed).collect()}
    assert got == {
        ("1", 60, "ul"): "same", ("1", 60, "dl"): "differs", ("1", 120, None): "same",
        ("9", 60, "ul"): "only_published", ("2", 60, "ul"): "only_recomputed",
    }


def as_published(windows):
    """A window table as messages of the output topic."""
    number = F.row_number().over(Window.orderBy("window_end", *KEY)).cast("long")
    return stats.encode_windows(windows).select(
        number.alias("msg_id"), F.lit("out").alias("topic"), F.lit(0).alias("kafka_partition"), number.alias("kafka_offset"),
        F.timestamp_seconds("window_end").alias("kafka_ts"), F.encode("value", "utf-8").alias("value"))


def test_minute_windows_roll_up_to_hourly_ones(spark, tables):
    minutes = jobs.windows_of(spark, tables, WindowSpec(60))
    got = by_window(pub.rollup_published_windows(as_published(minutes), 60, 3600).collect())
    expected = by_window(jobs.hourly_slice_windows(spark, tables).collect())
    assert len(got) > 100 and set(got) == set(expected)
    for key, (n, metrics) in expected.items():
        assert got[key][0] == n and set(got[key][1]) == set(metrics)
        for name, values in metrics.items():
            assert all(close(a, b, 1e-6) for a, b in zip(values, got[key][1][name])), (key, name)


def test_rollup_of_filled_and_masked_windows(spark):
    none = dict.fromkeys(("mean", "min", "max", "std", "count"))
    docs = [msg("1", 60, 1, STATS), msg("1", 120, 0, {"ul": none | {"count": 0}}), msg("1", 3600, 2, {"dl": none}),
            msg("1", 3660, 3, {})]
    rows = pub.rollup_published_windows(frame(spark, [(0, i, i, d) for i, d in enumerate(docs)]), 60, 3600).collect()
    got = {(r.window_end, r.metric): (r.windows, r.sample_count, r.mean, r.std, r["count"]) for r in rows}
    assert got == {(3600, "ul"): (3, 3, 1.0, 0.0, 1), (3600, "dl"): (3, 3, None, None, 0), (7200, None): (1, 3, None, None, None)}


def test_policy_breaches(spark, tables):
    rules = jobs.rules(spark, tables).where(policy.binds(policy.DEFAULT_SOURCE))
    minutes = jobs.windows_of(spark, tables, WindowSpec(60))
    applied = policy.policy_apply(minutes, jobs.default_policy(spark, tables))
    assert pub.policy_breaches(as_published(applied), rules, 60).count() == 0
    made = spark.createDataFrame(
        [(1, "deny", "tag", "dnn", "internet"), (2, "deny", "tag", "dnn", "Internet"), (3, "hash", "tag", "event", None),
         (4, "hash", "tag", "snssai_sd", None), (5, "redact", "tag", "snssai_sd", None), (6, "redact", "metric", "ul", None),
         (7, "drop", "metric", "dl", None), (8, "drop", "tag", "snssai_sst", None)],
        "rule_id bigint, effect string, scope string, field string, match_value string")
    shown = msg("1", 60, 1, STATS | {"dl": None})
    hidden = msg(None, 60, 1, {"ul": None}, dnn=None, event="0" * 64, snssai_sd="[REDACTED]")
    got = pub.policy_breaches(frame(spark, [(0, 1, 1, shown), (0, 2, 2, hidden)]), made, 60).collect()
    assert sorted((r.msg_id, r.rule_id) for r in got) == [(0, 1), (0, 3), (0, 5), (0, 6), (0, 7), (0, 8)]


def test_current_metrics_on_a_stream(spark, tables):
    got = jobs.current_slice_metrics(spark, tables).collect()
    best = {}
    rows = pub.flatten_messages(pub.window_messages(jobs.published(spark, tables)), keep=("kafka_partition", "kafka_offset"))
    for r in rows.collect():
        if (r["count"] or 0) > 0:
            key = (*[r[k] for k in KEY], r.window_duration_seconds, r.metric)
            order = (r.window_end, r.kafka_ts, r.kafka_partition, r.kafka_offset)
            best[key] = max(best.get(key, ((),)), (order, r.window_start, r.sample_count, r.mean, r["count"]))
    assert {(*[r[k] for k in KEY], r.window_duration_seconds, r.metric): (r.window_end, r.mean, r["count"]) for r in got} == {
        k: (v[0][0], v[3], v[4]) for k, v in best.items()}
    assert len(got) == len(best)


def test_equal_numbers_are_one_variant(spark):
    forms = [json.dumps(msg("1", 60, 1, {"a 1.0": {"mean": 0.5}})).replace("0.5", n).encode() for n in ("10", "10.0", "1e1")]
    other = json.dumps(msg("1", 60, 1, {"a 1": {"mean": 10}})).encode()
    (same,) = pub.conflicting_published_windows(frame(spark, [(0, i, i, d) for i, d in enumerate(forms)])).collect()
    assert (same.copies, same.variants) == (3, 1)
    (two,) = pub.conflicting_published_windows(frame(spark, [(0, 1, 1, forms[0]), (0, 2, 2, other)])).collect()
    assert two.variants == 2


def test_drift_compares_only_what_can_be_recomputed(spark, tables):
    minutes = jobs.windows_of(spark, tables, WindowSpec(60))
    recomputed = stats.flatten(minutes).cache()
    five = jobs.windows_of(spark, tables, WindowSpec(300))
    filled = minutes.limit(3).withColumn("sample_count", F.lit(0).cast("long")).withColumn("dnn", F.lit("quiet"))
    hidden = minutes.limit(3).withColumn("dnn", F.lit("[REDACTED]"))
    outside = minutes.limit(3).withColumn("window_end", F.col("window_end") + 10**8)
    sent = as_published(minutes.unionByName(five).unionByName(filled).unionByName(hidden).unionByName(outside))
    drift = pub.window_drift(pub.comparable(pub.latest_published_windows(sent), recomputed, 60), recomputed)
    assert {r.status: r["count"] for r in drift.groupBy("status").count().collect()} == {"same": recomputed.count()}
