"""Ranked lexical search: the best documents for each query of a given set.

Texts are tokenised once: every document keeps its length and how often it holds each term of the
queries. A task then works through its documents in batches. For one query it takes the terms
rarest first and adds their gains to one accumulator per document. Once the gains still to come
cannot lift a new document to the lowest score that counts, no accumulator is created any more;
those that exist are still updated by every term, so their scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicestat.plans.tables import stored

#: Queries are worked through in blocks of about this many characters, small enough to send to every task.
BLOCK_CHARS = 4_000_000
#: Tasks whose results are ranked together before all are.
TASKS_TOGETHER = 64
#: Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z lose their case.
_TERM_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in (ord(chr(c).lower()) if c < 128 else c for c in range(256)))
_POSTINGS = "n int, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text, repeats included, in UTF-8; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _count_terms(vocabulary: dict[bytes, int]):
    """Per text: its number of terms, and which terms of ``vocabulary`` it holds how often."""

    @F.pandas_udf(_POSTINGS)
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = terms_of(text)
            known = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int64, len(found))
            counts = np.bincount(known + 1, minlength=1)[1:] if len(vocabulary) < len(found) else None
            if counts is None:
                terms, counts = np.unique(known[known >= 0], return_counts=True)
            else:
                terms = np.flatnonzero(counts)
                counts = counts[terms]
            rows.append((len(found), terms.astype(np.int32), counts.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return of


@dataclass(frozen=True)
class Ranker:
    """Scores documents for a block of queries.

    ``queries`` has the terms of each query, rarest first; ``weights`` is by term.
    """

    queries: list[np.ndarray]
    weights: np.ndarray
    documents: int
    total_terms: int
    top: int

    def gains(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each (document, term) adds to a score, in whole numbers."""
        norm = 50 + 50 * lengths * self.documents // max(1, self.total_terms)
        return self.weights[terms] * (1_000_000_000 * counts // (1_000 * counts + 20 * norm))

    def rank(self, batches: Iterator[tuple[np.ndarray, ...]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The best (scores, ids) of each query over batches of (ids, lengths, sizes, terms, counts)."""
        empty = np.zeros(0, np.int64)
        best = [(empty, empty)] * len(self.queries)
        for ids, lengths, sizes, terms, counts in batches:
            row = np.repeat(np.arange(len(ids)), sizes)
            gains = self.gains(terms, counts, lengths[row])
            order = np.argsort(terms, kind="stable")
            row, gains = row[order], gains[order]
            bounds = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
            most = np.zeros(len(self.weights), np.int64)
            held = np.flatnonzero(np.diff(bounds))
            if len(held):
                most[held] = np.maximum.reduceat(gains, bounds[held])
            scores = np.zeros(len(ids), np.int64)
            for q, query in enumerate(self.queries):
                least = int(best[q][0][-1]) if len(best[q][0]) == self.top else 0
                self._accumulate(query, row, gains, bounds, most, scores, least)
                best[q] = self._best(best[q], scores, ids)
                scores[:] = 0
        return best

    def _accumulate(self, query, row, gains, bounds, most, scores: np.ndarray, least: int) -> None:
        """Add up the gains of one query, rarest term first, into ``scores``."""
        to_come = np.cumsum(most[query][::-1])[::-1].tolist()
        creating = True
        for term, bound in zip(query.tolist(), to_come):
            a, b = bounds[term], bounds[term + 1]
            if a == b:
                continue
            if creating and bound < max(least, int(scores.max())):
                # A new document that ties with the lowest score may still win by its id.
                creating = bound >= max(least, self._kth(scores))
            if creating:
                scores[row[a:b]] += gains[a:b]
            else:
                open_ = scores[row[a:b]] > 0
                scores[row[a:b][open_]] += gains[a:b][open_]

    def _kth(self, scores: np.ndarray) -> int:
        return int(np.partition(scores, -self.top)[-self.top]) if len(scores) >= self.top else 0

    def _best(self, before: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray):
        found = np.flatnonzero(scores >= max(1, self._kth(scores)))
        values, names = np.concatenate([before[0], scores[found]]), np.concatenate([before[1], ids[found]])
        order = np.lexsort((names, -values))[: self.top]
        return values[order], names[order]


def _flat(lists: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)


def _ranked(postings: DataFrame, ranker: Ranker, items: list[int | None]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = ranker.rank(
            (b["doc_id"].to_numpy(np.int64), b["n"].to_numpy(np.int64), b["terms"].str.len().to_numpy(np.int64),
             _flat(b["terms"]), _flat(b["counts"])) for b in batches if len(b))
        for query, (scores, ids) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": query, "doc_id": ids, "score": scores, "part": TaskContext.get().partitionId()})

    found = postings.where("doc_id is not null and size(terms) > 0").select("doc_id", "n", "terms", "counts")
    found = found.mapInPandas(run, "query int, doc_id long, score long, part int")
    place = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("part", F.floor(F.col("part") / TASKS_TOGETHER))
    found = found.withColumn("rank", place("query", "part")).where(F.col("rank") <= ranker.top)
    found = found.withColumn("rank", place("query")).where(F.col("rank") <= ranker.top)
    names = F.array(*[F.lit(i).cast("long") for i in items])
    return found.select(F.get(names, "query").alias("item_id"), F.col("rank").cast("int"), "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest score for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id, and documents
    that share no term with a query are left out. Rows that repeat an item_id are one query with
    the terms of all; a null text has no terms. Rows that repeat a doc_id each count as a document;
    rows without a doc_id count in the statistics but are never returned.
    """
    total = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_CHARS
    results = [
        _search_block(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), top)
        for block in range(blocks)]
    out = results[0]
    for result in results[1:]:
        out = out.union(result)
    return out


def _search_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    wanted: dict[int | None, set[bytes]] = {}
    for r in queries.select("item_id", "text").collect():
        wanted.setdefault(r.item_id, set()).update(terms_of(r.text))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted.values())))}
    counted = docs.select("doc_id", _count_terms(vocabulary)("text").alias("found"))
    postings = stored(counted.select("doc_id", "found.*"))
    documents, total = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    rarest_first = lambda terms: np.array(sorted(map(vocabulary.get, terms), key=lambda t: (holding[t], t)), np.int64)
    items = list(wanted)
    return _ranked(postings, Ranker([rarest_first(wanted[i]) for i in items], weights, documents, total, top), items)
