"""Hard negatives: rows of other labels that score almost as high as an anchor's best positives.

Vectors hold whole numbers and are compared by their inner product. Every vector is rotated and
described by a few one-bit codes: the signs of its coordinates, then the signs of what the first
code leaves over, and so on. With each code its alignment with the vector is stored, so that two
vectors' codes give an estimate of their score from bit counts alone, and what all codes leave over
bounds the error by the Cauchy-Schwarz inequality. Only rows whose interval can still matter are
scored exactly.

Anchors and rows are packed into blocks of bounded size, and every block of anchors meets every
block of rows once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicestat.plans.tables import stored

CODES = 4
ROWS_IN_BLOCK = 16_384
ANCHORS_IN_BLOCK = 2_048
#: Components are cut off at this size, so that scores fit into 64 bits.
LARGEST = 1 << 26
_SEED = 20_260_302
_BLOCK = "ids binary, labels binary, vectors binary, bits binary, scales binary, norms binary"
_PAIR = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))[0]


class Codes:
    """One-bit codes of several vectors: bits by (code, word, vector), scales by (code, vector).

    ``norms`` has each vector's length, the length of what the codes describe, and of the rest.
    """

    def __init__(self, bits: np.ndarray, scales: np.ndarray, norms: np.ndarray, size: int):
        self.bits, self.scales, self.norms, self.size = bits, scales, norms, size

    @staticmethod
    def of(vectors: np.ndarray, turn: np.ndarray) -> Codes:
        turned = vectors @ turn
        rest, bits, codes = turned.copy(), [], []
        for _ in range(CODES):
            signs = rest > 0
            scale = np.abs(rest).mean(axis=1)
            rest -= np.where(signs, scale[:, None], -scale[:, None])
            padded = np.zeros((len(vectors), -(-vectors.shape[1] // 64) * 64), bool)
            padded[:, : signs.shape[1]] = signs
            bits.append(np.packbits(padded, axis=1).view(np.uint64).T)
            codes.append(np.where(signs, 1.0, -1.0))
        # Each code's weight, chosen for all codes together; the small term keeps equal codes apart.
        codes = np.stack(codes, axis=1)
        among = codes @ codes.transpose(0, 2, 1) + 1e-6 * np.eye(CODES)
        scales = np.linalg.solve(among, codes @ turned[:, :, None])
        described = (scales * codes).sum(axis=1)
        norms = [np.linalg.norm(v, axis=1) for v in (turned, described, turned - described)]
        return Codes(np.array(bits), scales[:, :, 0].T.copy(), np.array(norms), vectors.shape[1])

    def interval(self, other: Codes, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of all vectors with vector ``i`` of ``other``."""
        guess = np.zeros(self.bits.shape[2])
        for bits, scales in zip(self.bits, self.scales):
            part = np.full(len(guess), self.size * other.scales[:, i].sum())
            for code, scale in zip(other.bits[:, :, i], other.scales[:, i]):
                for word, own in zip(bits, code):
                    part -= 2 * scale * np.bitwise_count(word ^ own)
            guess += scales * part
        whole, _, rest = other.norms[:, i]
        # The last term covers rounding.
        error = whole * self.norms[2] + rest * self.norms[1] + 1e-9 * whole * self.norms[0] + 1e-6
        return guess - error, guess + error


class Block:
    """Vectors with their ids, labels and codes, as one row of a table."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.labels, self.vectors, self.codes = ids, labels, vectors, codes
        # Sums of products of whole numbers are exact in doubles below 2**53.
        self.exact_in_doubles = not len(ids) or codes.norms[0].max() < 1 << 26
        self.wide = vectors.astype(np.float64 if self.exact_in_doubles else np.int64)

    @staticmethod
    def pack(rows: pd.DataFrame, turn: np.ndarray) -> dict[str, bytes]:
        vectors = np.zeros((len(rows), len(turn)), np.int32)
        for row, vector in zip(vectors, rows["vector"]):
            row[: len(vector)] = vector
        codes = Codes.of(vectors.astype(np.float64), turn)
        columns = rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), vectors, codes.bits, codes.scales, codes.norms
        return {c.split()[0]: x.tobytes() for c, x in zip(_BLOCK.split(", "), columns)}

    @staticmethod
    def unpack(size: int, ids, labels, vectors, bits, scales, norms) -> Block:
        n = len(ids) // 8
        codes = Codes(
            np.frombuffer(bits, np.uint64).reshape(CODES, -(-size // 64), n), np.frombuffer(scales).reshape(CODES, n),
            np.frombuffer(norms).reshape(3, n), size)
        return Block(
            np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.int32).reshape(n, size), codes)

    def scores(self, rows: np.ndarray, other: Block, i: int) -> np.ndarray:
        """Exact inner products of some rows with vector ``i`` of ``other``."""
        if self.exact_in_doubles and other.exact_in_doubles:
            # Above a quarter of all rows, scoring every row takes less time than copying those wanted.
            scores = self.wide[rows] @ other.wide[i] if 4 * len(rows) < len(self.ids) else (self.wide @ other.wide[i])[rows]
            return scores.astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ other.vectors[i].astype(np.int64)

    def first(self, rows: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Places in ``rows`` of the highest scores; equal ones by id."""
        return np.lexsort((self.ids[rows], -scores))[:most]


def _bar(low: np.ndarray, most: int) -> float:
    """A score that at least ``most`` rows reach for certain."""
    return np.partition(low, -most)[-most] if len(low) >= most else -np.inf


def best_positives(anchors: Block, rows: Block, most: int) -> Iterator[tuple]:
    """(anchor, positive, score) of the highest-scoring rows with an anchor's own label."""
    for i, (anchor, label) in enumerate(zip(anchors.ids, anchors.labels)):
        same = np.flatnonzero((rows.labels == label) & (rows.ids != anchor))
        low, high = (bound[same] for bound in rows.codes.interval(anchors.codes, i))
        left = same[high >= _bar(low, most)]
        scores = rows.scores(left, anchors, i)
        for j in rows.first(left, scores, most):
            yield anchor, rows.ids[left[j]], scores[j]


def best_negatives(anchors: Block, positives: list, rows: Block, most: int, percent: tuple[int, int]) -> Iterator[tuple]:
    """Rows of _PAIR: other labels, scoring from ``percent[0]`` to ``percent[1]`` % of a positive."""
    for i, (anchor, label) in enumerate(zip(anchors.ids, anchors.labels)):
        other = np.flatnonzero(rows.labels != label)
        low, high = (bound[other] for bound in rows.codes.interval(anchors.codes, i))
        windows = []
        for positive in positives[i]:
            least, greatest = (p * positive["score"] / 100 for p in percent)
            certain = low[(low >= least) & (high <= greatest)]
            windows.append((positive, (high >= max(least, _bar(certain, most))) & (low <= greatest)))
        if not windows:
            continue
        left = np.flatnonzero(np.logical_or.reduce([w for _, w in windows]))
        scores = rows.scores(other[left], anchors, i)
        for positive, window in windows:
            least, greatest = (p * int(positive["score"]) for p in percent)
            fits = np.flatnonzero(window[left] & (100 * scores >= least) & (100 * scores <= greatest))
            for j in fits[rows.first(other[left[fits]], scores[fits], most)]:
                yield anchor, positive["id"], positive["score"], rows.ids[other[left[j]]], scores[j]


def _blocks(rows: DataFrame, in_block: int, turn: np.ndarray, number: str, extra: str = "") -> DataFrame:
    """Pack rows (id, label, vector) into blocks of about ``in_block``, numbered from zero."""
    count = 1 + rows.count() // in_block

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        more = {"positives": list(group["positives"])} if extra else {}
        return pd.DataFrame([{number: group[number].iloc[0], **Block.pack(group, turn), **more}])

    dealt = rows.withColumn(number, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return stored(dealt.groupBy(number).applyInPandas(pack, f"{number} int, {_BLOCK}{extra}"))


def _meet(anchors: DataFrame, rows: DataFrame, size: int, schema: str, compare) -> DataFrame:
    """Every block of anchors with every block of rows.

    Blocks of anchors are copied to each block of rows, which are larger and stay single. The copies are
    sorted and shuffled: Spark judges them by the size of one and would broadcast them all through the driver.
    """
    columns = [c.split()[0] for c in _BLOCK.split(", ")]
    left = anchors.select("*", F.explode(rows.agg(F.collect_list("r")).scalar()).alias("r"))
    right = rows.select("r", *[F.col(c).alias(f"row_{c}") for c in columns])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell in batch.to_dict("records"):
                a = Block.unpack(size, *[cell[c] for c in columns])
                b = Block.unpack(size, *[cell[f"row_{c}"] for c in columns])
                yield pd.DataFrame(compare(a, b, cell), columns=[c.split()[0] for c in schema.split(", ")])

    return left.join(right.hint("merge"), "r").mapInPandas(run, schema)


def _first(found: DataFrame, key: list[str], score: str, name: str, most: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc(score), name))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def usable(items: DataFrame, scale: int) -> DataFrame:
    """Rows (id, label, vector) that can be compared, each component as floor(scale * x)."""
    whole = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = items.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    once = rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("first"))
    return once.select("id", F.col("first.label").cast("long").alias("label"), "first.vector")


def hard_negatives(
    items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score a little less.

    ``items`` has id, label and vector; ``is_anchor`` picks anchors by id. Positives are the
    ``positives`` highest-scoring other rows of the anchor's label. Negatives score from ``percent[0]``
    to ``percent[1]`` % of the positive. Equal scores go by id. Rows with a null id, label or
    vector, or a component that is null or not finite, take no part; of rows that repeat an id, the one with the
    smallest label, then vector, counts; shorter vectors are filled up with zeros. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = stored(usable(items, scale))
    size = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    turn = rotation(size)
    blocks = _blocks(rows, ROWS_IN_BLOCK, turn, "r")
    anchors = rows.where(is_anchor)
    close = _meet(
        _blocks(anchors, ANCHORS_IN_BLOCK, turn, "a"), blocks, size, "anchor_id long, id long, score long",
        lambda a, b, _: best_positives(a, b, positives))
    best = _first(close, ["anchor_id"], "score", "id", positives)
    best = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    ready = _blocks(anchors.join(best, "id"), ANCHORS_IN_BLOCK, turn, "a", ", positives array<array<struct<id: long, score: long>>>")
    found = _meet(ready, blocks, size, _PAIR, lambda a, b, cell: best_negatives(a, list(cell["positives"]), b, negatives, percent))
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
