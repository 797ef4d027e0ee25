import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from slicestat.llm import hard_negatives as mining
from slicestat.llm.hard_negatives import Codes, hard_negatives, rotation

SCHEMA = "id long, label int, vector array<float>, rank int"


def plain_negatives(rows, every, positives=5, negatives=3):
    """All scores of all pairs, sorted."""
    first = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        first[i] = min(first.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, (label, vector) in first.items():
        if anchor % every:
            continue
        scored = sorted((-score(vector, v), i, other) for i, (other, v) in first.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def made_up(seed, n, size):
    """Clustered vectors, with copies, equal scores and rows that can't be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, size))
    vectors = (centres[rng.integers(0, 12, n)] + rng.standard_normal((n, size)) * 0.7).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(n + i, i % 2, rows[10][2]) for i in range(60)]
    odd = [None] + [math.nan] * (size - 1), [math.inf] * size, None, [0.0] * size, rows[3][2][: size // 2]
    rows += [(2 * n + i, 1, v) for i, v in enumerate(odd)]
    return rows + [(2 * n + 20, None, rows[0][2]), (None, 1, rows[0][2]), (10, 3, rows[5][2]), (20, 0, rows[20][2])]


@pytest.mark.parametrize("size", [5, 64, 70])
def test_matches_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(mining, "ROWS_IN_BLOCK", 150)
    monkeypatch.setattr(mining, "ANCHORS_IN_BLOCK", 20)
    rows = made_up(size, 400, size)
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    found = hard_negatives(frame, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)


def test_blocks_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, i % 2, [float(i), 1.0], 0) for i in range(40)], SCHEMA)
    blocks = lambda name: mining._blocks(mining.usable(rows, 1), 10, rotation(2), name)
    met = mining._meet(blocks("a"), blocks("r"), 2, "rows long", lambda a, b, _: [(len(a.ids) * len(b.ids),)])
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.agg(F.sum("rows")).first()[0] == 40 * 40


def test_large_components(spark):
    rows = [(i, i % 2, [20_000.0 * (i + 1)] * 3 + [7.0 * i]) for i in range(12)]
    found = hard_negatives(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 5)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_intervals_hold_the_scores_and_are_narrow():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.standard_normal((500, 64)) * 32)
    codes = Codes.of(vectors, rotation(64))
    shares = []
    for i in range(100):
        low, high = codes.interval(codes, i)
        scores = vectors @ vectors[i]
        assert (low <= scores).all() and (scores <= high).all()
        # The lengths alone would allow twice their product.
        shares.append((high - low) / (2 * codes.norms[0] * codes.norms[0, i]))
    assert np.mean(shares) < 0.35
