"""Secrets in text: known credential shapes, and strings that look random.

Three patterns find assignments of passwords and keys, cloud access keys and long hexadecimal
strings. Beside them, every long unbroken string is a candidate: a window slides over each
stretch of one character class, and where the Shannon entropy of the window reaches that
class's threshold the string is taken for a secret, unless the allow list knows it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from math import log2

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_CHARS = 6
#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes with the entropy, in bits a character, from which a window looks random.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{20,}"), 3.0),
    (re.compile(r"[0-9A-Z]{20,}"), 3.5),
    (re.compile(r"[0-9A-Za-z+/_=-]{20,}"), 3.7),
)
#: Strings that look random and are public: UUIDs, digests of nothing, data URIs' padding, and
#: words: letters of one case, or with capitals only where a word starts, in camel case too.
ALLOWED = (
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    r"d41d8cd98f00b204e9800998ecf8427e",
    r"da39a3ee5e6b4b0d3255bfef95601890afd80709",
    r"[a-z_=-]+|[A-Z_=-]+",
    r"(?:[_=-]|(?<![A-Za-z])[a-z]+|[A-Z][a-z]{2,}|[A-Z][a-z]?(?=[_=-]|$|[A-Z][a-z]{2}))+",
    r"[0-9_=-]+",
)
_WEIGHTED = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def random_stretch(text: str, threshold: float) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches ``threshold``, or nothing.

    The window's character counts change by one in and one out, and so does the sum of
    count * log2(count) that the entropy needs.
    """
    counts: dict[str, int] = {}
    total, start, end = 0.0, None, 0
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _WEIGHTED[n + 1] - _WEIGHTED[n] if n < WINDOW else 0.0
        if i + 1 < WINDOW:
            continue
        if log2(WINDOW) - total / WINDOW >= threshold:
            start, end = i + 1 - WINDOW if start is None else start, i + 1
        gone = text[i + 1 - WINDOW]
        n = counts[gone]
        counts[gone] = n - 1
        total += _WEIGHTED[n - 1] - _WEIGHTED[n]
    return None if start is None else (start, end)


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, in code points; none in a null text.

    Entropy spans that lie wholly within spans of known shapes are left out, as they add nothing.
    """
    if not text:
        return []
    known = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    known += [("access", *m.span()) for m in ACCESS.finditer(text)]
    known += [("hex", *m.span()) for m in HEX.finditer(text)]
    added = set()
    for candidate in CANDIDATE.finditer(text):
        if allowed.fullmatch(candidate[0]):
            continue
        for chars, threshold in CLASSES:
            for run in chars.finditer(candidate[0]):
                if not allowed.fullmatch(run[0]) and (found := random_stretch(run[0], threshold)):
                    at = candidate.start() + run.start()
                    added.add(("entropy", at + found[0], at + found[1]))
    covered = _merged({("known", s, e) for _, s, e in known})
    starts = [s for _, s, _ in covered]
    # Only the last known span that begins by then can hold an added one.
    before = lambda start: covered[bisect_right(starts, start) - 1][2] if starts and starts[0] <= start else -1
    spans = known + [a for a in _merged(added) if before(a[1]) < a[2]]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _merged(spans: set[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    out: list[tuple[str, int, int]] = []
    for kind, start, end in sorted(spans):
        if out and start <= out[-1][2]:
            out[-1] = (kind, out[-1][1], max(end, out[-1][2]))
        else:
            out.append((kind, start, end))
    return out


def secret_spans(text: Column | str, allow: Sequence[str] = ALLOWED) -> Column:
    """Secrets of a text as an array of (kind, start, end); ``allow`` holds patterns of public strings."""
    pattern = "|".join(f"(?:{a})" for a in allow) or r"(?!)"

    @F.pandas_udf(SPAN_TYPE)
    def of(texts: pd.Series) -> pd.Series:
        allowed = re.compile(pattern)
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, allowed)] for t in texts], dtype=object)

    return of(text)


def redact(text: Column | str, allow: Sequence[str] = ALLOWED, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping secrets share one. Null stays null."""
    pattern = "|".join(f"(?:{a})" for a in allow) or r"(?!)"

    def clean(value: str | None, allowed: re.Pattern) -> str | None:
        out, at = [], 0
        for _, start, end in find_secrets(value, allowed):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        allowed = re.compile(pattern)
        return pd.Series([clean(t, allowed) for t in texts], dtype=object)

    return of(text)
