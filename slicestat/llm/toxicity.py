"""Toxicity scores from a factorization machine over hashed terms.

Every text becomes the set of its hashed words and word beginnings. A linear model weighs
terms one by one; the factorization machine also learns a weight for each pair of terms, as
the product of two short vectors, so that an insult counts for more beside the mention of a
group than either does alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicestat.llm.arrays import SubstringHashes, ranges_of_size

TERM_BITS = 20
PREFIX_BYTES = 5
SAMPLE_ROWS = 20_000
#: A term whose labels are this far from chance (chi-squared) has a quarter of the greatest value.
TELLING_EXCESS = 10.0
UNTAUGHT_SCORE = 0.01
_BATCH_BYTES = 1 << 21


def text_terms(texts: list[str | None], index: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs of lower-cased texts; null texts have none.

    With ``index``, terms are replaced by their entries there, and those below 0 are left out.
    """
    encoded = [(t or "").lower().encode("utf-8", "replace") + b"\n" for t in texts]
    codes = np.frombuffer(b"".join(encoded), np.uint8)
    letter = (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = SubstringHashes(codes)
    words = hashes.of(starts, ends)
    beginnings = hashes.of(starts, np.minimum(ends, starts + PREFIX_BYTES)) * np.uint64(3)
    rows = np.searchsorted(np.cumsum([len(e) for e in encoded]), starts, side="right")
    terms = (np.concatenate([words, beginnings]) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    rows = np.tile(rows, 2)
    if index is not None:
        terms = index[terms]
        rows, terms = rows[terms >= 0], terms[terms >= 0]
    pairs = np.sort((rows << TERM_BITS) | terms)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass(frozen=True)
class FactorizationMachine:
    """score = sigmoid(bias + sum of term weights + sum over term pairs of dot(vector, vector))."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores of whole texts, worked through in batches of bounded size."""
        index = np.full(1 << TERM_BITS, -1, np.int64)
        index[self.terms] = np.arange(len(self.terms))
        out = np.empty(len(texts))
        for a, b in ranges_of_size([len(t or "") for t in texts], _BATCH_BYTES):
            out[a:b] = _sigmoid(self._raw(*text_terms(texts[a:b], index), b - a))
        return out

    def _raw(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        raw = self.bias + np.bincount(rows, self.weights[columns], n)
        for v in self.vectors.T:
            x = v[columns]
            raw += 0.5 * (np.bincount(rows, x, n) ** 2 - np.bincount(rows, x * x, n))
        return raw


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_machine(
    columns: np.ndarray, starts: np.ndarray, labels: np.ndarray, terms: np.ndarray,
    factors: int = 4, passes: int = 8, batch: int = 128, rate: float = 0.1, penalty: float = 1e-5, positive_weight: float = 3.0,
) -> FactorizationMachine:
    """Logistic loss with an L2 penalty, minimised by Adagrad over small batches of the sample.

    Text i has the entries ``columns[starts[i]:starts[i + 1]]`` of ``terms``. Every term takes part, with a value
    between 0 and 1 that grows with how unevenly the labels share it; without it the many rare terms would be
    learnt by heart. Where nothing can be learnt, as no text has a term or none is labelled
    harmless, every text scores UNTAUGHT_SCORE.
    """
    if not len(columns) or labels.all():
        bias = float(np.log(UNTAUGHT_SCORE / (1 - UNTAUGHT_SCORE)))
        return FactorizationMachine(np.zeros(0, np.int32), bias, np.zeros(0), np.zeros((0, factors)))
    n, width, rng = len(labels), len(terms), np.random.default_rng(7)
    share = (labels.sum() + 0.5) / (n + 1)
    count = lambda found: sum(np.bincount(part, minlength=width) for part in np.array_split(found, 32))
    expected = count(columns) * labels.mean()
    excess = (count(columns[np.repeat(labels > 0, np.diff(starts))]) - expected) ** 2 / (expected + 0.5)
    values = (excess / (excess + TELLING_EXCESS)) ** 2
    weight = np.where(labels > 0, positive_weight, 1.0)
    # One row a term: its weight, then its vector.
    parameters = np.zeros((width, factors + 1), np.float32)
    for f in range(1, factors + 1):
        parameters[:, f] = rng.normal(0, 0.01, width)
    squares, bias, bias_squares = np.full_like(parameters, 1e-8), np.log(share / (1 - share)), 1e-8
    place = np.zeros(width, np.int32)
    for _ in range(passes):
        order = rng.permutation(n)
        for picked in np.split(order, range(batch, n, batch)):
            counts = starts[picked + 1] - starts[picked]
            places = np.repeat(starts[picked] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            text = np.repeat(np.arange(len(picked)), counts)
            column = columns[places]
            place[column] = np.arange(len(column))
            found = column[place[column] == np.arange(len(column))]
            place[found] = np.arange(len(found))
            column = place[column]
            value, own = values[found], parameters[found]
            machine = FactorizationMachine(found, bias, own[:, 0] * value, np.asfortranarray(own[:, 1:] * value[:, None]))
            error = (_sigmoid(machine._raw(text, column, len(picked))) - labels[picked]) * weight[picked] / len(picked)
            at_term = error[text]
            total = np.bincount(column, at_term, len(found))
            gradient = penalty * own
            gradient[:, 0] += total * value
            for f, v in enumerate(machine.vectors.T, 1):
                sums = np.bincount(text, v[column], len(picked))
                gradient[:, f] += (np.bincount(column, at_term * sums[text], len(found)) - total * v) * value
            squares[found] += gradient**2
            parameters[found] -= rate * gradient / np.sqrt(squares[found])
            bias_squares += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_squares)
    del squares
    parameters *= values[:, None].astype(np.float32)
    return FactorizationMachine(terms, float(bias), parameters[:, 0], parameters[:, 1:])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null: unlabelled). A document that
    repeats an id counts once for each row. The sample is bounded, so its ids are broadcast and texts are
    never shuffled; only the hashed terms of its texts reach the fit. Without labels every text scores
    UNTAUGHT_SCORE.
    """
    picked = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    @F.pandas_udf("array<int>")
    def terms_of(texts: pd.Series) -> pd.Series:
        found: list[np.ndarray] = []
        values = list(texts)
        for a, b in ranges_of_size([len(t or "") for t in values], _BATCH_BYTES):
            rows, columns = text_terms(values[a:b])
            found += np.split(columns.astype(np.int32), np.searchsorted(rows, np.arange(1, b - a)))
        return pd.Series(found)

    data = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "doc_id", "label", terms_of("text").alias("terms")).toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    found = data["terms"].combine_chunks()
    truth, starts, columns = data["label"].to_numpy(), found.offsets.to_numpy(), found.values.to_numpy()
    del data, found
    present = np.zeros(1 << TERM_BITS, bool)
    present[columns] = True
    columns = (np.cumsum(present, dtype=np.int32) - 1)[columns]
    return fit_machine(columns, starts, truth, np.flatnonzero(present).astype(np.int32))


def toxicity(text: Column | str, machine: FactorizationMachine) -> Column:
    """Probability that a text is toxic, from its words alone. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score(list(texts)))

    return score(text)
