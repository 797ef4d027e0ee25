import math
import random
import re

import numpy as np

from slicestat.llm import ranked_search
from slicestat.llm.ranked_search import Ranker, search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items, top):
    """Scores of all documents for all items, straight from the formula."""
    texts = [(i, plain_terms(t)) for i, t in docs]
    held = [t for _, t in texts if t]
    total = sum(map(len, held))
    df = {}
    for t in held:
        for term in set(t):
            df[term] = df.get(term, 0) + 1
    out = []
    for item, text in items:
        scored = []
        for doc, terms in texts:
            if doc is None:
                continue
            m, score = 50 + 50 * len(terms) * len(held) // max(1, total), 0
            for term in set(plain_terms(text)) & set(terms):
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[term] + 1)))
                tf = terms.count(term)
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_terms():
    for text in ("Ab-c É9  x_y\tZ\x00q", "", None, "日本 Ünï\x7fa\u0085b c", "...", "a" * 10_000):
        assert [t.decode() for t in terms_of(text)] == plain_terms(text)


def corpus(seed, n):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "été"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rnd.choices(words, weights, k=rnd.choice([0, 1, 5, 30, 200])))) for i in range(n)]
    docs += [(n + i, docs[7][1]) for i in range(40)]
    docs += [(n + 50, None), (n + 51, ""), (None, "w1 w2"), (n + 52, "W3 w59 " * 3000), (3, "w1 w40")]
    rnd.shuffle(docs)
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 4, 20])))) for i in range(20)]
    return docs, items + [(90, None), (91, "unknown"), (92, docs[0][1])]


def test_matches_plain_scores(spark, monkeypatch):
    docs, items = corpus(1, 400)
    frame = spark.createDataFrame([(d, t, 0, 0) for d, t in docs], "doc_id long, text string, n int, score int").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items, 10)
    assert sorted(map(tuple, search(frame, queries, 10).collect())) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 100)
    assert sorted(map(tuple, search(frame, queries, 10).collect())) == expected


def test_repeated_items_are_one_query(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "c")], "doc_id long, text string")
    once = spark.createDataFrame([(5, "a b")], "item_id long, text string")
    parts = spark.createDataFrame([(5, "a"), (5, "b"), (5, "b"), (5, None)], "item_id long, text string")
    assert search(docs, once).collect() == search(docs, parts).collect() != []


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "a b")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def test_no_accumulators_once_the_rest_is_too_small():
    """A common term updates the documents found by a rare one and adds no others."""
    ranker = Ranker([np.array([0, 1])], np.array([9000, 10]), 100, 1000, 2)
    row = np.concatenate([[3, 5], np.arange(100)])
    gains = np.concatenate([[900, 800], np.full(100, 7)])
    scores = np.zeros(100, np.int64)
    ranker._accumulate(ranker.queries[0], row, gains, np.array([0, 2, 102]), np.array([900, 7]), scores, 0)
    assert {i: s for i, s in enumerate(scores.tolist()) if s} == {3: 907, 5: 807}
