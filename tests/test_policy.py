"""Field policies: validation, gating, drop, hash and redact."""

import datetime as dt
import hashlib

import pytest
from helpers import make_messages, record

from slicestat.operators import policy as pol
from slicestat.operators.stats import flatten, window_table
from slicestat.operators.windows import WindowSpec
from slicestat.sources.records import valid_records

RULE_SCHEMA = (
    "rule_id bigint, source_id string, sink_id string, action string, effect string, scope string, "
    "field string, match_value string, salt string, priority int, enabled boolean, updated_at timestamp"
)
T0 = dt.datetime(2026, 1, 1)


def rules_df(spark, rows):
    full = []
    for r in rows:
        base = dict(source_id="data-processor", sink_id="kafka", action="write", match_value=None, salt=None,
                    priority=10, enabled=True)
        base.update(r)
        full.append((base["rule_id"], base["source_id"], base["sink_id"], base["action"], base["effect"],
                     base["scope"], base["field"], base["match_value"], base["salt"], base["priority"],
                     base["enabled"], T0))
    return spark.createDataFrame(full, RULE_SCHEMA)


STANDARD = [
    dict(rule_id=1, effect="deny", scope="tag", field="dnn", match_value="ims"),
    dict(rule_id=2, effect="drop", scope="metric", field="dl"),
    dict(rule_id=3, effect="hash", scope="tag", field="snssai_sd", salt="s1"),
    dict(rule_id=4, effect="redact", scope="tag", field="dnn"),
    dict(rule_id=5, effect="redact", scope="metric", field="pdb"),
    dict(rule_id=6, effect="deny", scope="tag", field="event", match_value="X", enabled=False),
    dict(rule_id=7, effect="drop", scope="tag", field="cell_id"),
    dict(rule_id=8, effect="deny", scope="tag", field="dnn", match_value="internet", sink_id="s3"),
]


def windows(spark):
    recs = [
        record(1, {"ul": 1.0, "dl": 2.0, "pdb": 3.0}),
        record(2, {"ul": 1.0}, dnn="ims"),
        record(3, {"dl": 5.0}, sst="2"),
        record(4, {"ul": 1.0}, event="X"),
    ]
    return window_table(valid_records(make_messages(spark, recs)), WindowSpec(10))


def test_validate_rules(spark):
    rows = STANDARD + [
        dict(rule_id=10, effect="encrypt", scope="tag", field="dnn"),
        dict(rule_id=11, effect="drop", scope="row", field="dnn"),
        dict(rule_id=12, effect="drop", scope="tag", field=None),
        dict(rule_id=13, effect="deny", scope="tag", field="dnn"),
        dict(rule_id=14, effect="deny", scope="metric", field="dnn", match_value="x"),
        dict(rule_id=15, effect="hash", scope="metric", field="ul"),
        dict(rule_id=16, effect="drop", scope="tag", field=""),
    ]
    got = {r.rule_id: (r.valid, r.reason, r.applies) for r in pol.validate_policy_rules(rules_df(spark, rows)).collect()}
    assert got[1] == (True, None, True)
    assert got[6] == (True, None, False)
    assert got[8] == (True, None, False)
    assert got[10][1] == "unknown_effect"
    assert got[11][1] == "unknown_scope"
    assert got[12][1] == "missing_field"
    assert got[13][1] == "bad_deny"
    assert got[14][1] == "bad_deny"
    assert got[15][1] == "hash_on_metric"
    assert got[16][1] == "missing_field"
    with pytest.raises(pol.InvalidPolicy):
        pol.load_policy(rules_df(spark, rows))


def test_policy_apply(spark):
    p = pol.load_policy(rules_df(spark, STANDARD))
    out = flatten(pol.policy_apply(windows(spark), p)).collect()
    sd_hash = hashlib.sha256(b"s10000a5").hexdigest()
    assert {r.snssai_sd for r in out} == {sd_hash}
    assert {r.dnn for r in out} == {"[REDACTED]"}
    by_sst = {}
    for r in out:
        by_sst.setdefault((r.snssai_sst, r.event), []).append(r)
    assert set(by_sst) == {("3", "NETWORK_PERFORMANCE"), ("2", "NETWORK_PERFORMANCE"), ("3", "X")}
    metrics = {r.metric: r for r in by_sst[("3", "NETWORK_PERFORMANCE")]}
    assert set(metrics) == {"ul", "pdb"}
    assert metrics["pdb"].mean is None and metrics["pdb"]["count"] is None
    assert metrics["ul"].mean == 1.0
    (only,) = by_sst[("2", "NETWORK_PERFORMANCE")]
    assert only.metric is None and only.sample_count == 1


def test_gate_and_denied(spark):
    p = pol.load_policy(rules_df(spark, STANDARD))
    w = windows(spark)
    assert pol.policy_gate(w, p).count() == 3
    (d,) = pol.denied_windows(w, p).collect()
    assert d.dnn == "ims" and d.rule_ids == [1]


def test_precedence_and_equal_tags_stay_separate(spark):
    rules = [
        dict(rule_id=1, effect="hash", scope="tag", field="dnn", salt=None),
        dict(rule_id=2, effect="redact", scope="tag", field="dnn"),
        dict(rule_id=3, effect="drop", scope="tag", field="event"),
        dict(rule_id=4, effect="redact", scope="tag", field="event"),
        dict(rule_id=5, effect="hash", scope="tag", field="snssai_sst"),
    ]
    p = pol.load_policy(rules_df(spark, rules))
    out = flatten(pol.policy_apply(windows(spark), p)).collect()
    assert {r.dnn for r in out} == {"[REDACTED]"}
    assert {r.event for r in out} == {None}
    assert {r.snssai_sst for r in out} == {hashlib.sha256(b"3").hexdigest(), hashlib.sha256(b"2").hexdigest()}
    assert len(out) == flatten(windows(spark)).count()


def test_policy_applies_to_filled_rows(spark):
    from slicestat.operators import gaps

    spec = WindowSpec(10)
    p = pol.load_policy(rules_df(spark, STANDARD))
    w = window_table(valid_records(make_messages(spark, [record(5, {"ul": 1.0, "dl": 2.0}), record(6, dnn="ims")])), spec)
    out = flatten(pol.policy_apply(gaps.zero_fill(w, spec, as_of=30), p)).where("sample_count = 0").collect()
    assert sorted((r.window_end, r.metric, r.dnn) for r in out) == [(20, "ul", "[REDACTED]"), (30, "ul", "[REDACTED]")]


def test_policy_jobs_on_tables_match_plain_python(spark, tables):
    from slicestat.plans import jobs

    rules = [r.asDict() for r in spark.read.parquet(f"{tables}/policy_rules.parquet").collect()]
    binding = [r for r in rules if r["enabled"] and (r["source_id"], r["sink_id"], r["action"]) ==
               ("data-processor", "kafka", "write")]
    tags = ["snssai_sst", "snssai_sd", "dnn", "event"]

    def transform(row):
        if any(r["effect"] == "deny" and r["field"] in tags and row[r["field"]] == r["match_value"] for r in binding):
            return None
        out = dict(row)
        for t in tags:
            effects = {r["effect"]: r for r in binding if r["scope"] == "tag" and r["field"] == t}
            if "drop" in effects:
                out[t] = None
            elif "redact" in effects:
                out[t] = "[REDACTED]"
            elif "hash" in effects:
                out[t] = hashlib.sha256(((effects["hash"]["salt"] or "") + row[t]).encode()).hexdigest()
        metric_rules = {r["effect"] for r in binding if r["scope"] == "metric" and r["field"] == row["metric"]}
        if "drop" in metric_rules:
            return "dropped", out
        if "redact" in metric_rules:
            out.update(mean=None, min=None, max=None, std=None, count=None)
        return "kept", out

    window_key = tags + ["window_end"]
    expected, windows_with_rows = [], {}
    for row in jobs.tumbling_windows(spark, tables).collect():
        d = row.asDict()
        res = transform(d)
        if res is None:
            continue
        kind, out = res
        wk = tuple(d[k] for k in window_key)
        windows_with_rows.setdefault(wk, [out, False])
        if kind == "kept":
            expected.append(out)
            windows_with_rows[wk][1] = True
    for out, has_rows in windows_with_rows.values():
        if not has_rows:
            expected.append(dict(out, metric=None, mean=None, min=None, max=None, std=None, count=None))
    got = [r.asDict() for r in jobs.policy_apply(spark, tables).collect()]

    columns = tags + ["window_start", "window_end", "sample_count", "metric", "mean", "count"]

    def norm(rows):
        return sorted(repr(tuple(r[c] for c in columns)) for r in rows)

    assert len(got) == len(expected)
    assert norm(expected) == norm(got)


def test_thousands_of_deny_rules(spark):
    rules = tuple(pol.Rule(i, "deny", "tag", "dnn", f"n{i}", None, 0) for i in range(5000))
    rows = spark.createDataFrame([("n7",), ("other",), (None,)], "dnn string")
    p = pol.Policy(rules)
    assert [r.dnn for r in rows.where(pol.allowed(p, ["dnn"])).collect()] == ["other", None]
    assert [r.ids for r in rows.select(pol.deny_hits(p, ["dnn"]).alias("ids")).collect()] == [[7], [], []]
