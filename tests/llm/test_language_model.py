import math
import random
from collections import Counter, defaultdict

import numpy as np

from slicestat.llm import language_model as lm


def plain_model(texts):
    """Interpolated modified Kneser-Ney, by recursion over dictionaries."""
    clean = ["\x02" * (lm.ORDER - 1) + " ".join(t.lower().split()) for t in texts]
    levels = {lm.ORDER: Counter(t[i : i + lm.ORDER] for t in clean for i in range(len(t) - lm.ORDER + 1))}
    for n in range(lm.ORDER - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    taken, totals, passed = {}, {}, {}
    for n, grams in levels.items():
        of = Counter(grams.values())
        share = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.0
        taken[n] = [min(max(k - (k + 1) * share * of[k + 1] / of[k], 0.1), k - 0.1) if of[k] else 0.5 for k in (1, 2, 3)]
        totals[n], passed[n] = Counter(), defaultdict(float)
        for g, c in grams.items():
            totals[n][g[:-1]] += c
            passed[n][g[:-1]] += taken[n][min(c, 3) - 1]

    def p(gram):
        n = len(gram)
        shorter = p(gram[1:]) if n > 1 else 1 / (len(levels[1]) + 1)
        total = totals[n][gram[:-1]]
        if not total:
            return shorter
        count = levels[n][gram]
        own = (count - taken[n][min(count, 3) - 1]) / total if count else 0.0
        return own + passed[n][gram[:-1]] / total * shorter

    return p


def test_probabilities_match_recursion(spark, monkeypatch):
    rnd = random.Random(1)
    texts = ["".join(rnd.choice("aabbcdé \n") for _ in range(rnd.randint(0, 60))) for _ in range(80)]
    monkeypatch.setattr(lm, "SHARD_ROWS", 100)
    model = lm.train(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))
    p = plain_model(texts)
    asked = [*texts[:10], "Abc zq abba", "", "  ", None, "c" * 500]
    for text, got in zip(asked, model.surprise(asked)):
        clean = " ".join((text or "").lower().split())
        padded = "\x02" * (lm.ORDER - 1) + clean
        expected = -np.mean([math.log(p(padded[i : i + lm.ORDER])) for i in range(len(clean))]) if clean else 0.0
        assert abs(got - expected) < 1e-5
    assert abs(sum(p("aab"[-lm.ORDER + 1 :] + c) for c in "abcdé \x00") - 1) < 1e-6


def test_judge_keeps_usual_texts(spark):
    rnd = random.Random(2)
    prose = lambda: " ".join(rnd.choice(["the", "house", "of", "green", "trees", "stands", "here"]) for _ in range(40))
    rows = [(i, prose(), "en", 0.0) for i in range(60)]
    rows += [(100, "zq!x#" * 60, "en", 0.0), (101, None, None, 0.0), (102, "", "xx", 0.0), (103, prose(), "xx", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, surprise double")
    ids = docs.where("doc_id < 60")
    got = {r.doc_id: r.kept for r in lm.judge(docs, ids.where("doc_id % 3 > 0"), ids.where("doc_id % 3 = 0")).collect()}
    assert len(got) == len(rows) and [i for i, kept in got.items() if not kept] == [100]
    assert lm.judge(docs, ids.limit(0), ids.limit(0)).where("kept").count() == len(rows)
    assert lm.judge(docs.limit(0), ids, ids).count() == 0
