"""Deployment settings parsing and configured runs."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from slicestat.operators import policy, stats
from slicestat.operators.windows import WindowSpec
from slicestat.plans import deployments, settings

SCHEMA = (
    "setting_id bigint, component_id string, window_duration string, slide_interval string, "
    "allowed_lateness string, empty_window_strategy string, group_ttl_seconds string, start_time string, "
    "policy_enabled string, updated_at timestamp"
)


def test_validate_settings(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "a", "60", None, "20", "SKIP", None, None, "false", t),
        (2, "b", " 60 ", "+60", "10", "zero_fill", "3600", None, "TRUE", t),
        (3, "c", "300", "60", "0", "Skip", "", "1772416800", "yes", t),
        (4, "d", "60", "0", "10", "SKIP", None, None, "false", t),
        (5, "e", "60", "-5", "10", "SKIP", None, None, "false", t),
        (6, "f", "60", "90", "10", "SKIP", None, None, "false", t),
        (7, "g", "sixty", None, "10", "SKIP", None, None, "false", t),
        (8, "h", "60", None, "10", "ZERO-FILL", None, None, "false", t),
        (9, "i", "60", None, "10", " zero_fill", None, None, "false", t),
        (10, "j", "60", None, "10", "SKIP", "ten", None, "false", t),
        (11, "k", "60", None, "10", "SKIP", None, "-1", "false", t),
        (12, "l", "60", None, "-3", "SKIP", None, None, "false", t),
        (13, "m", "0", None, "10", "SKIP", None, None, "false", t),
        (14, "n", "99999999999999999999", None, "10", "SKIP", None, None, "false", t),
    ]
    got = {r.setting_id: r for r in settings.validate_settings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got[1])[1:] == (None, 60, 60, 20, "SKIP", None, None, False)
    assert tuple(got[2])[1:] == (None, 60, 60, 10, "ZERO_FILL", 3600, None, True)
    assert tuple(got[3])[1:] == (None, 300, 60, 0, "SKIP", None, 1772416800, False)
    reasons = {k: v.reason for k, v in got.items()}
    assert reasons == {
        1: None, 2: None, 3: None, 4: "bad_slide", 5: "bad_slide", 6: "bad_slide", 7: "bad_duration",
        8: "bad_strategy", 9: "bad_strategy", 10: "bad_ttl", 11: "bad_start", 12: "bad_lateness",
        13: "bad_duration", 14: "bad_duration",
    }
    assert all(v.size is None and v.policy is None for k, v in got.items() if v.reason)


def test_windows_of_thousands_of_settings_and_rules(spark):
    """All settings go through one plan, each with its own grid and policy."""
    records = spark.createDataFrame(
        [("1", "a", "x", "E", dt.datetime(2026, 1, 1, 0, 0, s), {"up": float(s), "down": 1.0}) for s in (5, 25, 45)]
        + [("2", "a", "x", "E", dt.datetime(2026, 1, 1, 0, 0, 5), {"up": 1.0})],
        "snssai_sst string, snssai_sd string, dnn string, event string, event_time timestamp, metrics map<string,double>")
    made = dt.datetime(2026, 1, 1)
    given = [(i, f"c{i % 3}", str(10 + 10 * (i % 2)), None, "0", "ZERO_FILL" if i % 2 == 0 else "SKIP", None, None, "true", made)
             for i in range(2_000)]
    rules = [(i, "c0", "deny", "tag", "snssai_sst", str(i + 2), None, 0) for i in range(5_000)] + [
        (6_000, "c0", "drop", "metric", "down", None, None, 0), (6_001, "c0", "redact", "metric", "up", None, None, 0),
        (6_002, "c0", "hash", "tag", "dnn", None, "s", 0), (6_003, "c0", "redact", "tag", "snssai_sd", None, None, 0),
        (6_004, "c2", "mask", "tag", "dnn", None, None, 0)]
    rules = spark.createDataFrame(
        rules, "rule_id bigint, source_id string, effect string, scope string, field string, match_value string, "
        "salt string, priority int").selectExpr("*", "'kafka' sink_id", "'write' action", "true enabled")
    checked = deployments.checked_settings(spark.createDataFrame(given, SCHEMA), rules).cache()
    refused = checked.where("reason = 'invalid_policy'")
    assert refused.count() == sum(i % 3 == 2 for i in range(2_000))
    out = deployments.deployment_windows(records, checked, rules).cache()
    sizes = {r.setting_id: r["count"] for r in out.groupBy("setting_id").count().collect()}
    # Ten-second windows of group 1: three with a record and two filled; group 2 has one and is filled four times.
    expected = {(0, 0): 5, (1, 0): 10, (0, 1): 3, (1, 1): 4}
    assert sizes == {i: expected[min(i % 3, 1), i % 2] for i in range(2_000) if i % 3 != 2}

    masked = [r for r in out.where("setting_id = 0").collect() if r.sample_count]
    assert {(r.snssai_sst, r.snssai_sd, r.dnn) for r in masked} == {("1", "[REDACTED]", hashlib.sha256(b"sx").hexdigest())}
    assert all(set(r.metrics) == {"up"} and set(r.metrics["up"]) == {None} for r in masked)
    plain = out.where("setting_id = 3").drop("setting_id")
    one = policy.load_policy(rules, source="c0")
    alone = policy.policy_apply(stats.window_table(records, WindowSpec(20)), one).select(plain.columns)
    assert sorted(map(str, plain.collect())) == sorted(map(str, alone.collect()))


def test_windows_are_not_shuffled_by_grid(spark):
    records = spark.createDataFrame(
        [("1", "", "a", "E", 5, {"up": 1.0})], "snssai_sst string, snssai_sd string, dnn string, event string, t long, metrics map<string,double>"
    ).withColumn("event_time", F.timestamp_seconds("t"))
    settings = spark.createDataFrame(
        [(i, 60 * i, 60, None, "SKIP", None, None, None) for i in (1, 2)],
        "setting_id long, size long, slide long, start_time long, strategy string, ttl long, source string, reason string")
    rules = spark.createDataFrame(
        [], "rule_id bigint, source_id string, sink_id string, action string, effect string, scope string, field string, "
        "match_value string, salt string, priority int, enabled boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = deployments.deployment_windows(records, settings, rules)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [grid" not in plan
        assert out.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
