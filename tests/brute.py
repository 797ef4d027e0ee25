"""Plain-Python statement of the decoding, validation and window rules.

Used by the tests as an independent check of the Spark jobs on small tables:
every rule is written out directly over Python values, one message at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

MIN_EPOCH, MAX_EPOCH = 0, 4102444800
_ZONE = r"(Z|[+-]\d{2}(?::?\d{2})?)?"
_EXT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(\.\d+)?" + _ZONE + r"\Z")
_BASIC = re.compile(r"^(\d{4})(\d{2})(\d{2})[T ](\d{2})(\d{2})(\d{2})(\.\d+)?" + _ZONE + r"\Z")


class _Bad(Exception):
    pass


def _no_constants(_name):
    raise _Bad()


def decode(value: bytes | None):
    """(ok, json value)."""
    if value is None:
        return False, None
    try:
        text = bytes(value).decode("utf-8")
        return True, json.loads(text, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError, _Bad):
        return False, None


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def candidates(value):
    if isinstance(value, list):
        return list(enumerate(value))
    return [(0, value)]


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def parse_iso(s: str):
    m = _EXT.match(s) or _BASIC.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, _frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        hh, mm = int(digits[:2]), int(digits[2:4] or 0)
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t.timestamp()


def event_seconds(ts, present: bool):
    """Epoch seconds (float) or None."""
    if not present or ts is None:
        return None
    k = kind(ts)
    if k == "number":
        sec = float(ts) if not isinstance(ts, int) else ts
    elif k == "string":
        sec = parse_iso(ts)
        if sec is None:
            return None
    else:
        return None
    if not (MIN_EPOCH <= sec < MAX_EPOCH):
        return None
    return sec


def check(rec):
    """(reason or None, record dict)."""
    if not isinstance(rec, dict):
        return "not_object", None
    tags = rec.get("tags")
    if not isinstance(tags, dict) or tags.get("snssai_sst") is None or tags.get("dnn") is None:
        return "missing_tag", None
    t = event_seconds(rec.get("timestamp"), "timestamp" in rec)
    if t is None:
        return "bad_time", None
    metrics = rec.get("metrics")
    numeric = {}
    if isinstance(metrics, dict):
        for name, v in metrics.items():
            if kind(v) in ("number", "boolean"):
                numeric[name] = float(v)
    key = (
        text(tags["snssai_sst"]),
        text(tags.get("snssai_sd")) or "",
        text(tags["dnn"]),
        text(rec.get("event")) or "",
    )
    return None, {"key": key, "t": t, "metrics": numeric}


def valid_records(rows):
    """rows: iterable of dicts with msg_id, kafka_partition, kafka_offset, value (+ kafka_ts)."""
    out = []
    for r in rows:
        ok, value = decode(r["value"])
        if not ok:
            continue
        for idx, rec in candidates(value):
            reason, v = check(rec)
            if reason is None:
                v.update(msg_id=r["msg_id"], record_index=idx, kafka_ts=r.get("kafka_ts"))
                out.append(v)
    return out


def rejection_counts(rows):
    counts = defaultdict(int)
    for r in rows:
        ok, value = decode(r["value"])
        if not ok:
            counts["malformed"] += 1
            continue
        for _idx, rec in candidates(value):
            reason, _ = check(rec)
            if reason:
                counts[reason] += 1
    return dict(counts)


def window_ends(t: float, size: int, slide: int, origin: int = 0):
    """Grid ends e = origin + k*slide with e - size <= t < e."""
    first = origin + (math.floor((t - origin) / slide) + 1) * slide
    e = first
    while e - size <= t:
        yield e
        e += slide


def window_stats(recs, size, slide=None, origin=None):
    """{(key, end): (sample_count, {metric: (mean, min, max, std, count)})}."""
    slide = slide or size
    acc = defaultdict(lambda: [0, defaultdict(list)])
    for r in recs:
        for e in window_ends(r["t"], size, slide, origin or 0):
            if origin is not None and e <= origin:
                continue
            a = acc[(r["key"], e)]
            a[0] += 1
            for m, v in r["metrics"].items():
                a[1][m].append(v)
    out = {}
    for k, (n, vals) in acc.items():
        ms = {}
        for m, xs in vals.items():
            mean = sum(xs) / len(xs)
            std = 0.0 if len(xs) == 1 else math.sqrt(sum((x - mean) ** 2 for x in xs) / (len(xs) - 1))
            ms[m] = (mean, min(xs), max(xs), std, len(xs))
        out[k] = (n, ms)
    return out


def zero_fill(stats, slide, ttl=None, size=None, last_seen=None, as_of=None):
    """Filled windows {(key, end): metric names} for a window_stats result.

    ``last_seen`` maps (key, end) to the whole-second latest event time of that
    non-empty window (needed with a TTL).
    """
    by_group = defaultdict(list)
    for key, end in stats:
        by_group[key].append(end)
    if as_of is None:
        as_of = max(end for _k, end in stats)
    fills = {}
    for key, ends in by_group.items():
        ends.sort()
        for i, end in enumerate(ends):
            nxt = ends[i + 1] if i + 1 < len(ends) else None
            e = end + slide
            while e <= as_of and (nxt is None or e < nxt):
                if ttl is not None and not (e < last_seen[(key, end)] + ttl + size):
                    break
                fills[(key, e)] = (end, sorted(stats[(key, end)][1]))
                e += slide
    return fills


def last_seen(recs, size, slide=None):
    out = {}
    for r in recs:
        for e in window_ends(r["t"], size, slide or size):
            k = (r["key"], e)
            out[k] = max(out.get(k, -1), math.floor(r["t"]))
    return out


def stream_kept(recs, size, slide, lateness, batch_seconds=60):
    """(kept (record, end) pairs, late rows, final watermark) under the micro-batch rule."""
    batches = defaultdict(list)
    for r in recs:
        b = math.floor(r["kafka_ts"].timestamp() / batch_seconds) if hasattr(r["kafka_ts"], "timestamp") else None
        batches[b].append(r)
    running = None
    kept, late = [], []
    for b in sorted(batches):
        wm = None if running is None else running - lateness
        for r in batches[b]:
            for e in window_ends(r["t"], size, slide):
                if wm is not None and e <= wm:
                    late.append((r, e, wm))
                else:
                    kept.append((r, e))
        mx = max(r["t"] for r in batches[b])
        running = mx if running is None else max(running, mx)
    return kept, late, running - lateness
