"""Shared helpers for building inputs and reading results in tests."""

import datetime as dt
import json

from slicestat.sources.messages import RAW_SCHEMA


def payload(v):
    if v is None or isinstance(v, bytes):
        return v
    if isinstance(v, str):
        return v.encode("utf-8")
    return json.dumps(v).encode("utf-8")


def make_messages(spark, values, kafka_ts=None):
    """Raw-schema messages from Python values (bytes as is, str as UTF-8, others as JSON)."""
    rows = []
    for i, v in enumerate(values):
        ts = kafka_ts[i] if kafka_ts else dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
        rows.append((i, "network.data.ingested", 0, i, ts, None, payload(v)))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def record(time, metrics=None, **parts):
    """A telemetry record made up for tests: a factory's network with twelve devices.

    ``sst``, ``sd`` and ``dnn`` replace tags, other ``parts`` fields; None removes a tag or the event.
    """
    made = {
        "tags": {"snssai_sst": "3", "snssai_sd": "0000a5", "dnn": "factory"},
        "event": "NETWORK_PERFORMANCE",
        "timestamp": time,
        "metrics": {"active_ues": 12.0} if metrics is None else metrics,
    }
    for part, value in parts.items():
        tag = {"sst": "snssai_sst", "sd": "snssai_sd", "dnn": "dnn"}.get(part)
        place, name = (made["tags"], tag) if tag else (made, part)
        if value is None and (tag or part == "event"):
            del place[name]
        else:
            place[name] = value
    return made


def by_window(rows):
    """{(key, window_end): (sample_count, {metric: (mean, min, max, std, count)})} from flat rows."""
    out = {}
    for r in rows:
        key = ((r.snssai_sst, r.snssai_sd, r.dnn, r.event), r.window_end)
        n, ms = out.setdefault(key, (r.sample_count, {}))
        if r.metric is not None:
            ms[r.metric] = (r.mean, r.min, r.max, r.std, r["count"])
    return out


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def same_windows(expected, got):
    """Number of windows that differ between two by_window-shaped dicts."""
    bad = 0
    for k in set(expected) | set(got):
        if k not in expected or k not in got:
            bad += 1
            continue
        en, ems = expected[k]
        gn, gms = got[k]
        if en != gn or set(ems) != set(gms):
            bad += 1
        elif any(not all(close(x, y) for x, y in zip(ems[m], gms[m])) for m in ems):
            bad += 1
    return bad
