import os
import random

from slicestat.llm.packing import best_fit_decreasing, packed_sequences
from slicestat.llm.pieces import PieceModel


def plain_best_fit(sizes, length):
    free, out = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [f for f in free if f >= sizes[i]]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - sizes[i])
        else:
            free.append(length - sizes[i])
        out.append(sorted(free))
    return sorted(free)


def test_best_fit_matches_plain_search():
    rnd = random.Random(1)
    for length in (1, 7, 64, 100):
        sizes = [rnd.randint(1, length) for _ in range(300)]
        sequences = best_fit_decreasing(sizes, length)
        assert sorted(i for s in sequences for i in s) == list(range(300))
        assert sorted(length - sum(sizes[i] for i in s) for s in sequences) == plain_best_fit(sizes, length)


def test_documents_come_back_whole(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts = {1: "One two three.", 2: None, 3: "", 4: "long text " * 500, 5: "é", 6: "One two three."}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int")
    parts = {}
    for r in packed_sequences(docs, model, 64, padding=7).collect():
        assert len(r.ids) == len(r.positions) == 64 and set(r.ids[r.segment_ends[-1] :]) <= {7}
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, [0, *r.segment_ends], r.segment_ends):
            parts[doc, start] = r.ids[a:b]
            assert r.positions[a:b] == list(range(b - a))
    whole = {i: sum((v for (d, _), v in sorted(parts.items()) if d == i), []) for i in texts}
    assert whole == {i: PieceModel(model).encode([t])[0].tolist() for i, t in texts.items()}
    assert packed_sequences(docs.limit(0), model, 64).count() == 0
