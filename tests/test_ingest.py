"""Decoding, envelope splitting, validation and rejection of raw messages."""

import datetime as dt

import brute
import pytest
from helpers import make_messages, record
from pyspark.sql import functions as F

from slicestat.functions.time import ISO_BASIC
from slicestat.plans import jobs
from slicestat.sources import messages as msgs
from slicestat.sources import records as recs

UTC = dt.timezone.utc


def test_envelope_and_rejects(spark):
    # Payloads made up for the test, some deliberately corrupted: [valid, 5, valid], [], a cut
    # payload, a tombstone, invalid UTF-8, a bare NaN, a bare string and a padded object.
    values = [
        [record(5), 5, record(6)],
        [],
        '{"tags": {"snssai_sst": "1"',
        None,
        b'{"tags": {"dnn": "\xff\xfe"}}',
        '{"tags": {"snssai_sst": "1", "dnn": "x"}, "timestamp": 5, "metrics": {"a": NaN}}',
        '"heartbeat"',
        ' {"tags": {"snssai_sst": "1", "dnn": "x"}, "timestamp": 7} ',
    ]
    m = make_messages(spark, values)
    valid = recs.valid_records(m).orderBy("msg_id", "record_index").collect()
    assert [(r.msg_id, r.record_index) for r in valid] == [(0, 0), (0, 2), (7, 0)]
    assert valid[2].metrics == {}
    rejected = {(r.msg_id, r.record_index): r.reason for r in recs.rejected_records(m).collect()}
    assert rejected == {
        (0, 1): "not_object",
        (2, None): "malformed",
        (3, None): "malformed",
        (4, None): "malformed",
        (5, None): "malformed",
        (6, 0): "not_object",
    }
    kinds = {r.msg_id: r.json_kind for r in msgs.decode_messages(m).collect()}
    assert kinds == {0: "array", 1: "array", 6: "string", 7: "object"}
    elements = msgs.flatten_envelope(m).where("msg_id = 0").orderBy("record_index").collect()
    assert [e.element_kind for e in elements] == ["object", "number", "object"]


def test_metric_value_types_and_duplicate_keys(spark):
    raw = (
        '{"tags": {"snssai_sst": "1", "dnn": "internet"}, "timestamp": 5, '
        '"metrics": {"a": 1, "b": "2", "c": true, "d": 2.5, "e": null, "f": [1], "g": {"x": 1}, '
        '"h": false, "d": 3.5}}'
    )
    m = make_messages(spark, [raw])
    (row,) = recs.valid_records(m).collect()
    assert row.metrics == {"a": 1.0, "c": 1.0, "d": 3.5, "h": 0.0}
    kinds = {r.metric: (r.value_kind, r.value) for r in recs.metric_values(m).collect()}
    assert kinds == {
        "a": ("number", 1.0), "b": ("string", None), "c": ("boolean", 1.0), "d": ("number", 3.5),
        "e": ("null", None), "f": ("array", None), "g": ("object", None), "h": ("boolean", 0.0),
    }


def test_key_coercion_and_exact_text(spark):
    values = [
        record(5, sst=3, sd=None),
        record(6, sst="3", sd=None),
        record(7, dnn="FACTORY", event=None),
        record(8, dnn=" factory "),
        {"tags": {"snssai_sst": "1", "dnn": "x", "snssai_sd": None}, "event": None, "timestamp": 9},
        record(10, sst=None),
        {"tags": {"snssai_sst": "1", "dnn": None}, "timestamp": 11},
        {"timestamp": 12, "metrics": {}},
        record(13, sst="", dnn="0"),
    ]
    m = make_messages(spark, values)
    keys = sorted(tuple(r)[4:] for r in recs.slice_keys(recs.valid_records(m)).collect())
    assert keys == sorted(
        [
            ("3", "", "factory", "NETWORK_PERFORMANCE"),
            ("3", "", "factory", "NETWORK_PERFORMANCE"),
            ("3", "0000a5", "FACTORY", ""),
            ("3", "0000a5", " factory ", "NETWORK_PERFORMANCE"),
            ("1", "", "x", ""),
            ("", "0000a5", "0", "NETWORK_PERFORMANCE"),
        ]
    )
    reasons = sorted(r.reason for r in recs.rejected_records(m).collect())
    assert reasons == ["missing_tag"] * 3
    assert recs.require_tags(m).count() == 6


@pytest.mark.parametrize(
    "ts, expected",
    [
        (1772409605, dt.datetime(2026, 3, 2, 0, 0, 5, tzinfo=UTC)),
        (1772409605.25, dt.datetime(2026, 3, 2, 0, 0, 5, 250000, tzinfo=UTC)),
        (1772409659.9999996, dt.datetime(2026, 3, 2, 0, 0, 59, 999999, tzinfo=UTC)),
        ("2026-03-02T00:15:00Z", dt.datetime(2026, 3, 2, 0, 15, tzinfo=UTC)),
        ("2026-03-02T02:15:00+02:00", dt.datetime(2026, 3, 2, 0, 15, tzinfo=UTC)),
        ("2026-03-01T18:45:00-05:30", dt.datetime(2026, 3, 2, 0, 15, tzinfo=UTC)),
        ("2026-03-02T00:15:00", dt.datetime(2026, 3, 2, 0, 15, tzinfo=UTC)),
        ("2026-03-02T00:15:00.987Z", dt.datetime(2026, 3, 2, 0, 15, tzinfo=UTC)),
        ("2026-03-02 00:15:07", dt.datetime(2026, 3, 2, 0, 15, 7, tzinfo=UTC)),
        ("20260302T001500Z", dt.datetime(2026, 3, 2, 0, 15, tzinfo=UTC)),
        (1772409605000, None),
        ("1772409605", None),
        ("2026-03-02", None),
        ("not a time", None),
        (None, None),
        (True, None),
        (-1, None),
    ],
)
def test_event_time_forms(spark, ts, expected):
    m = make_messages(spark, [{"tags": {"snssai_sst": "1", "dnn": "x"}, "timestamp": ts}])
    (row,) = recs.event_times(m).select(F.unix_micros("event_time").alias("us")).collect()
    if expected is None:
        assert row.us is None
    else:
        assert row.us == round(expected.timestamp() * 1_000_000)


def test_absent_timestamp_is_rejected(spark):
    m = make_messages(spark, [{"tags": {"snssai_sst": "1", "dnn": "x"}}])
    (row,) = recs.event_times(m).collect()
    assert row.raw_kind == "absent" and row.event_time is None
    assert [r.reason for r in recs.rejected_records(m).collect()] == ["bad_time"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_python_rules(spark, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = [r.asDict() for r in spark.read.parquet(os.path.join(tables, "slice_messages.parquet")).collect()]
    expected = brute.valid_records(raw)
    got = jobs.valid_records(spark, tables).select(
        "msg_id", "record_index", "snssai_sst", "snssai_sd", "dnn", "event",
        (F.unix_micros("event_time") / 1e6).alias("t"), "metrics",
    ).collect()
    assert len(got) == len(expected)
    exp = sorted((r["msg_id"], r["record_index"], r["key"], round(r["t"], 6), sorted(r["metrics"].items())) for r in expected)
    gt = sorted((r.msg_id, r.record_index, (r.snssai_sst, r.snssai_sd, r.dnn, r.event), round(r.t, 6),
                 sorted(r.metrics.items())) for r in got)
    assert exp == gt
    counts = {r.reason: r.rejected for r in jobs.rejection_counts(spark, tables).collect()}
    assert counts == brute.rejection_counts(raw)
    total_candidates = jobs.flatten_envelope(spark, tables).count()
    assert total_candidates == len(expected) + sum(v for k, v in counts.items() if k != "malformed")


def test_one_json_value_with_space_around_it(spark):
    """Payloads made up for the test: one value, then values with something behind them."""
    good = {'\n{"a": 1}': "object", "\t[1]\r\n": "array", " 7 ": "number", "null": "null"}
    bad = ['{"a": 1} junk', "{}{}", "{},{}", "[1] 2", "1],[2", "", "  "]
    rows = msgs.decode_messages(make_messages(spark, [*good, *bad])).collect()
    assert [r.json_kind for r in sorted(rows, key=lambda r: r.msg_id)] == list(good.values())


def test_basic_time_with_a_space(spark):
    rows = [record("20260302 001500"), record("2026-03-02T00:15:00\n")]
    assert [r.msg_id for r in recs.valid_records(make_messages(spark, rows)).collect()] == [0]


def test_event_times_are_parsed_once(spark):
    """Dropping records with unusable times must not parse every time again."""
    plan = recs.valid_records(make_messages(spark, [record(5)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(ISO_BASIC) == 1


def test_record_fields_come_straight_from_the_parsed_text(spark):
    m = make_messages(spark, [record(5)])
    for made in (recs.valid_records(m), recs.checked_records(m)):
        plan = made._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1
        # Records cut out as variants would be copied whole before their fields are read.
        assert "ArrayType(VariantType" not in plan


def test_numbers_as_timestamps(spark):
    times = {"5": 5.0, "5.25": 5.25, "5e0": 5.0, "4102444799": 4102444799.0, "4102444800": None, "-1": None,
             "9223372036854775807": None, "1e30": None, "true": None, '"5"': None, "null": None, "[5]": None}
    m = make_messages(spark, [f'{{"tags": {{"snssai_sst": "1", "dnn": "x"}}, "timestamp": {t}}}' for t in times])
    got = recs.event_times(m).orderBy("msg_id").select(F.unix_micros("event_time") / 1e6).collect()
    assert [r[0] for r in got] == list(times.values())
