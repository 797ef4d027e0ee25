"""Benchmark passages in documents, copied with few edits.

Benchmark texts are cut into overlapping segments. By the q-gram lemma, a region of a document
that holds a segment with at most k edits shares with it all but k*q of the segment's q-grams,
on neighbouring diagonals (position in the document minus position in the segment). Shared
q-grams are therefore counted per segment in overlapping bands of diagonals; only bands with
enough of them are aligned, within the band, to count the edits. Texts too short for that are
looked up as they are, between word boundaries.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicestat.config import run_folder
from slicestat.llm.arrays import SubstringHashes, ranges_of_size
from slicestat.plans.tables import stored

#: Short enough that a text of LEAST_CHARS characters or more shares one, however its edits are spread.
GRAM = 9
SEGMENT_CHARS = 100
LEAST_CHARS = 30
EDITS = 0.08
BLOCK_CHARS = 4_000_000
MATCH_TYPE = "array<struct<item: long, start: int, end: int, edits: int>>"
_BATCH_CHARS = 1 << 21
_FILTER_BITS = 20
_GAP = 32
#: Thai to Burmese, Khmer, kana and ideographs: written without spaces, so words may end anywhere.
_UNSPACED = ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x40000))


@cache
def _folded() -> np.ndarray:
    """Every code point without its case; letters that fold to several stay, so that positions do."""
    forms = ((c, c.casefold(), c.lower()) for c in map(chr, range(sys.maxunicode + 1)))
    folded = np.array([ord(f if len(f) == 1 else low if len(low) == 1 else c) for c, f, low in forms], np.uint32)
    folded[9:14] = 32
    return folded


def _codes(text: str | None) -> np.ndarray:
    """Code points without case and with white space as spaces, one for each of the text."""
    return _folded()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]


@cache
def _in_words() -> np.ndarray:
    """Whether each code point is a letter, mark or digit of a script that parts words by spaces."""
    found = np.array([unicodedata.category(c)[0] in "LMN" for c in map(chr, range(sys.maxunicode + 1))])
    for a, b in _UNSPACED:
        found[a:b] = False
    return found


def _trimmed(codes: np.ndarray) -> np.ndarray:
    """Without white space and control characters at both ends."""
    inner = np.flatnonzero(codes > 32)
    return codes[inner[0] : inner[-1] + 1] if len(inner) else codes[:0]


def _segments(codes: np.ndarray) -> list[np.ndarray]:
    """Overlapping pieces of a benchmark text; the last ends where the text ends."""
    starts = range(0, max(1, len(codes) - SEGMENT_CHARS + SEGMENT_CHARS // 2), SEGMENT_CHARS // 2)
    return [codes[max(0, min(s, len(codes) - SEGMENT_CHARS)) :][:SEGMENT_CHARS] for s in starts]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Sorted q-grams of every benchmark segment, with the segment and the position of each.

    ``short`` has texts under LEAST_CHARS characters by length: sorted hashes, and their items.
    """

    items: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    grams: np.ndarray
    segments: np.ndarray
    places: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def build(items: list[tuple[int, str | None]]) -> BenchmarkIndex:
        """Null and blank texts are left out."""
        whole = [(i, c) for i, t in items for c in [_codes(t)] if len(_trimmed(c))]
        cut = [(i, s) for i, c in whole if len(c) >= LEAST_CHARS for s in _segments(c)]
        by_length: dict[int, list[tuple[int, int]]] = {}
        for i, c in whole:
            if len(c) < LEAST_CHARS:
                text = _trimmed(c)
                by_length.setdefault(len(text), []).append((int(SubstringHashes(text).of_length(len(text))[0]), i))
        short = {n: tuple(np.array(x, t) for x, t in zip(zip(*sorted(found)), (np.uint64, np.int64))) for n, found in by_length.items()}
        codes = np.zeros((len(cut), SEGMENT_CHARS), np.uint32)
        for row, (_, segment) in enumerate(cut):
            codes[row, : len(segment)] = segment
        lengths = np.array([len(s) for _, s in cut], np.int64)
        grams = [SubstringHashes(s).of_length(GRAM) for _, s in cut]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        counts = [len(g) for g in grams]
        return BenchmarkIndex(
            np.array([i for i, _ in cut], np.int64), lengths, codes, hashes[order],
            np.repeat(np.arange(len(cut)), counts)[order],
            np.concatenate([*(np.arange(n) for n in counts), np.zeros(0, np.int64)]).astype(np.int64)[order],
            short,
        )

    def budget(self, segments: np.ndarray) -> np.ndarray:
        return (self.lengths[segments] * EDITS).astype(np.int64)

    def matches(self, texts: list[str | None]) -> list[list[dict]]:
        """Per text, the best match of every benchmark item found in it, by start."""
        out: list[list[dict]] = [[] for _ in texts]
        if not len(self.grams) and not self.short:
            return out
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        for a, b in ranges_of_size([len(t or "") for t in texts], _BATCH_CHARS):
            gap = np.zeros(_GAP, np.uint32)
            parts = [p for t in texts[a:b] for p in (_codes(t), gap)]
            begins = np.cumsum([_GAP] + [len(parts[i]) + _GAP for i in range(0, len(parts), 2)])
            flat = np.concatenate([gap, *parts, np.zeros(2 * SEGMENT_CHARS, np.uint32)])
            for segment, start, end, edits in zip(*self._regions(flat, present)):
                # By the end, as a passage that lacks its first characters seems to begin before its text.
                row = int(np.searchsorted(begins, end - 1, side="right")) - 1
                begin = int(begins[row])
                out[a + row].append({"item": int(self.items[segment]), "start": max(0, int(start) - begin), "end": min(int(end) - begin, len(texts[a + row])), "edits": int(edits)})
            for row, item, start, end in self._short_places(flat, begins):
                out[a + row].append({"item": item, "start": start, "end": end, "edits": 0})
        return [self._best(found) for found in out]

    def _short_places(self, flat: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, start, end) where a short text first stands between word boundaries in a row."""
        if not self.short:
            return
        hashes, in_word = SubstringHashes(flat), _in_words()[flat]
        for length, (known, items) in self.short.items():
            grams = hashes.of_length(length)
            at = np.flatnonzero(known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams)
            at = at[~(in_word[at - 1] & in_word[at]) & ~(in_word[at + length - 1] & in_word[at + length])]
            row = np.searchsorted(begins, at, side="right") - 1
            entry = np.searchsorted(known, grams[at])
            _, first = np.unique(row * len(known) + entry, return_index=True)
            for r, e, start in zip(row[first].tolist(), entry[first].tolist(), (at - begins[row])[first].tolist()):
                for item in items[e : np.searchsorted(known, known[e], side="right")].tolist():
                    yield r, item, start, start + length

    @staticmethod
    def _best(found: list[dict]) -> list[dict]:
        best: dict[int, dict] = {}
        for m in sorted(found, key=lambda m: (m["edits"], m["start"])):
            best.setdefault(m["item"], m)
        return sorted(best.values(), key=lambda m: (m["start"], m["item"]))

    def _regions(self, flat: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, ...]:
        grams = SubstringHashes(flat).of_length(GRAM)
        at = np.flatnonzero(present[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.grams, grams[at], side="left")
        count = np.searchsorted(self.grams, grams[at], side="right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        segment = self.segments[entry]
        diagonal = np.repeat(at, count) - self.places[entry]
        width = self.budget(segment) + 1
        band = diagonal // width
        # A region's diagonals span at most its edits, so one of two overlapping bands holds them all.
        keys = np.concatenate([(segment << 40) + band, (segment << 40) + band - 1])
        keys, shared = np.unique(keys, return_counts=True)
        segment, band = keys >> 40, keys & ((1 << 40) - 1)
        budget = self.budget(segment)
        enough = shared >= np.maximum(1, self.lengths[segment] - GRAM + 1 - budget * GRAM)
        segment, budget, low = segment[enough], budget[enough], (band * (budget + 1))[enough]
        return self._align(flat, segment, low, budget)

    def _align(self, flat: np.ndarray, segment: np.ndarray, low: np.ndarray, budget: np.ndarray) -> tuple[np.ndarray, ...]:
        """Edit distance of each segment to the text along diagonals from ``low``, with free ends."""
        if not len(segment):
            return (segment,) * 4
        most = int(budget.max())
        columns = np.arange(2 * (most + 1) + 2 * most)
        base = np.maximum(0, low - budget)
        cost = np.zeros((len(segment), len(columns)), np.int64)
        for i in range(SEGMENT_CHARS):
            text = flat[np.minimum(base[:, None] + columns + i, len(flat) - 1)]
            step = cost + (text != self.codes[segment, i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            step = np.minimum.accumulate(step - columns, axis=1) + columns
            cost = np.where((i < self.lengths[segment])[:, None], step, cost)
        best = cost.argmin(axis=1)
        edits = cost[np.arange(len(best)), best]
        end = base + best + self.lengths[segment]
        good = edits <= budget
        return segment[good], (end - self.lengths[segment])[good], end[good], edits[good]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """``docs`` with a column ``name``: benchmark items whose text recurs in the whole document.

    ``docs`` needs text, ``benchmark`` item_id and text; a null text has no matches, and an
    empty benchmark gives empty arrays. An item counts when one of its segments (100 characters, or
    the whole item if shorter) recurs with at most 8 % edits; one under 30 characters when it recurs
    as it is between word boundaries, so an item of one common word is in most documents. The benchmark is worked through in
    blocks of about ``BLOCK_CHARS`` characters, each small enough to send to every task. With
    several, each takes a pass of its own over the texts, so that only one is in memory at a time.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_CHARS

    def leaks(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        return _matcher(BenchmarkIndex.build([(r.item_id, r.text) for r in rows]))("text")

    if blocks == 1:
        return docs.withColumn(name, leaks(0))
    folder = run_folder(docs.sparkSession, "leaks")
    digest = F.sha2("text", 256)
    for block in range(blocks):
        found = docs.select(digest.alias("_digest"), F.explode(leaks(block)).alias("leak"))
        found.write.parquet(f"{folder}/{block}")
        del found
    found = docs.sparkSession.read.parquet(*[f"{folder}/{block}" for block in range(blocks)])
    by_start = F.sort_array(F.collect_set(F.struct("leak.start", "leak.item", "leak.end", "leak.edits")))
    in_order = F.transform(by_start, lambda m: F.struct(m["item"], m["start"], m["end"], m["edits"])).cast(MATCH_TYPE)
    found = stored(found.groupBy("_digest").agg(in_order.alias("_leaks")))
    joined = docs.join(found, digest == F.col("_digest"), "left")
    return joined.withColumn(name, F.coalesce("_leaks", F.array().cast(MATCH_TYPE))).drop("_digest", "_leaks")


def _matcher(index: BenchmarkIndex):
    @F.pandas_udf(MATCH_TYPE)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(index.matches(list(texts)), dtype=object)

    return of
