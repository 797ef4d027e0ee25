"""Exact removal of long strings that occur earlier in the corpus.

Whole suffix arrays don't fit text at this scale, but repetitive text parses into few distinct
phrases. Rolling hashes of short strings act as triggers: every window of REPEAT bytes is cut
at the smallest hash inside it, so equal windows are cut alike wherever they stand. A phrase is
a run of windows with one trigger; phrases overlap by a window, so each window lies in exactly
one of them. The dictionary holds every distinct phrase once, with its first place:

* a phrase that recurs is removed everywhere but at its first place, without reading it again;
* distinct phrases with one trigger may share part of their windows, and a phrase with its
  trigger twice may repeat itself. Only those are opened, at their first place: they are parsed
  again by longer triggers, and what is still in doubt is put in order window by window.

Windows matter to a depth of REPEAT bytes, so equal content is one rank and the order within a
rank is the place: what starts later is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicestat.llm.arrays import SubstringHashes, ranges_of_size
from slicestat.plans.tables import stored

REPEAT = 100
TRIGGERS = (32, 80)
_BATCH_BYTES = 1 << 19


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return values if reach == width else np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def phrases(texts: list[bytes], trigger_bytes: int) -> tuple[np.ndarray, ...]:
    """Phrases of all texts: row, start, number of windows, trigger hash, content hash, loops.

    A phrase loops if its trigger occurs in it more than once: it may repeat itself.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(texts), np.uint8)
    if len(flat) < REPEAT:
        return (np.zeros(0, np.int64),) * 6
    hashes = SubstringHashes(flat)
    short = hashes.of_length(trigger_bytes)
    trigger = _least(short, REPEAT - trigger_bytes + 1)
    row = np.repeat(np.arange(len(texts)), lengths)[: len(trigger)]
    inside = np.arange(len(trigger)) + REPEAT <= (begins + lengths)[row]
    at = np.flatnonzero(inside)
    if not len(at):
        return (np.zeros(0, np.int64),) * 6
    new = np.append(True, (trigger[at[1:]] != trigger[at[:-1]]) | (row[at[1:]] != row[at[:-1]]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    content = hashes.of(start, start + count + REPEAT - 1)
    reach = count + REPEAT - trigger_bytes
    before = np.cumsum(reach) - reach
    same = short[np.repeat(start - before, reach) + np.arange(reach.sum())] == np.repeat(trigger[start], reach)
    loops = np.add.reduceat(same, before, dtype=np.int64) > 1
    return row[start], start - begins[row[start]], count, trigger[start].view(np.int64), content.view(np.int64), loops


def _phrase_rows(trigger_bytes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, begins = list(batch["text"]), batch["doc_id"].to_numpy(), batch["begin"].to_numpy()
            for a, b in ranges_of_size([len(t) for t in texts], _BATCH_BYTES):
                row, start, count, trigger, content, loops = phrases(texts[a:b], trigger_bytes)
                begin = begins[a:b][row]
                yield pd.DataFrame({
                    "doc_id": ids[a:b][row], "begin": begin, "start": begin + start, "windows": count,
                    "trigger": trigger, "content": content, "loops": loops.astype(bool)})

    return rows


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window, as two hashes and a place."""
    for batch in batches:
        texts = list(batch["text"])
        for a, b in ranges_of_size([len(t) for t in texts], _BATCH_BYTES):
            lengths = np.array([len(t) for t in texts[a:b]], np.int64)
            counts = np.maximum(lengths - REPEAT + 1, 0)
            row = np.repeat(np.arange(b - a), counts)
            start = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            at = start + (np.cumsum(lengths) - lengths)[row]
            hashes = SubstringHashes(np.frombuffer(b"".join(texts[a:b]), np.uint8))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[a:b][row], "start": batch["begin"].to_numpy()[a:b][row] + start,
                "trigger": hashes.of(at, at + TRIGGERS[0]).view(np.int64), "content": hashes.of(at, at + REPEAT).view(np.int64)})


def _place() -> Column:
    return F.struct("doc_id", "start")


def _parse(units: DataFrame, trigger_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Ranges of phrases that occur earlier, and the phrases to open, as units.

    A unit is a stretch of a document: doc_id, begin (its first byte there) and text (binary).
    """
    schema = "doc_id long, begin int, start int, windows int, trigger long, content long, loops boolean"
    found = units.mapInPandas(_phrase_rows(trigger_bytes), schema)
    recurring = stored(
        found.groupBy("trigger")
        .agg(F.count("*").alias("n"), (F.max("loops") | (F.min("content") != F.max("content"))).alias("mixed"))
        .where("n > 1 or mixed").select("trigger", "mixed"))
    places = stored(found.drop("loops").join(recurring, "trigger"))
    firsts = stored(
        places.groupBy("trigger", "content", "mixed")
        .agg(F.min(F.struct("doc_id", "start", "begin", "windows")).alias("first"), F.count("*").alias("n")))
    later = places.join(firsts.where("n > 1").select("trigger", "content", "first"), ["trigger", "content"])
    later = later.where(_place() != F.struct("first.doc_id", "first.start"))
    ranges = later.select("doc_id", "start", (F.col("start") + F.col("windows") + REPEAT - 1).alias("end"))

    opened = firsts.where("mixed").groupBy("first.doc_id", "first.begin").agg(F.collect_list("first").alias("opened"))
    piece = lambda o: F.struct(
        o["start"].alias("begin"),
        F.substring("text", o["start"] - F.col("begin") + 1, o["windows"] + REPEAT - 1).alias("text"))
    pieces = units.join(opened, ["doc_id", "begin"]).select("doc_id", F.explode(F.transform("opened", piece)).alias("piece"))
    return ranges, stored(pieces.select("doc_id", "piece.begin", "piece.text"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges to remove from each document: (doc_id, ranges), for documents that have any.

    ``docs`` has doc_id and text. Rows without an id or a text are left out.
    """
    units = docs.where("doc_id is not null and text is not null")
    units = units.select("doc_id", F.lit(0).alias("begin"), F.col("text").cast("binary").alias("text"))
    found = []
    for trigger_bytes in TRIGGERS:
        ranges, units = _parse(units, trigger_bytes)
        found.append(ranges)
    windows = units.mapInPandas(_window_rows, "doc_id long, start int, trigger long, content long")
    ranked = stored(
        windows.groupBy("trigger", "content").agg(F.min(_place()).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = windows.join(ranked, ["trigger", "content"]).where(_place() != F.col("first"))
    found.append(later.select("doc_id", "start", (F.col("start") + REPEAT).alias("end")))
    return stored(joined_ranges(reduce(DataFrame.union, found)))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (doc_id, start, end) as one list a document, overlapping and touching ones as one."""
    by_start = Window.partitionBy("doc_id").orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum((F.col("start") > F.col("reached")).cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    joined = ranges.withColumn("reached", reached).withColumn("number", F.coalesce(number, F.lit(0))).groupBy("doc_id", "number")
    joined = joined.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one, by start."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ([] if ranges is None else ranges)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    cuts = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    spans = [merged(r) for r in ranges]
    return pd.DataFrame({
        "kept": [kept_bytes(t, s) for t, s in zip(texts, spans)],
        "n_removed": [sum(end - start for start, end in s) for s in spans], "n_spans": [len(s) for s in spans]})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every document the bytes of strings of REPEAT bytes that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one. Returns
    doc_id, kept (binary: the remaining bytes may cut a character), n_bytes, n_removed and
    n_spans. Null texts count as empty; rows that repeat a doc_id are taken for one document;
    rows without a doc_id stay whole.
    """
    cut = F.pandas_udf(_cut, "kept binary, n_removed long, n_spans long")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    joined = texts.join(repeated_ranges(docs), "doc_id", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "ranges").alias("cut"))
    return joined.select("doc_id", "cut.kept", "n_bytes", "cut.n_removed", "cut.n_spans")
