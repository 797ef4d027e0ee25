import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from slicestat.llm import sequence_packing
from slicestat.llm.configurations import Pieces, fill_rest, fractional, knapsack, pack
from slicestat.llm.sequence_packing import WordEncoder, packed_pieces, sequences


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


TEXTS = [
    "Plain words, twice: plain words.", None, "", " ", "a\n\nb\tc d  e\u001ff", "it's we'll 'S 42 naïve Ünï ΣΑΣ İ", "e ́x é",
    "<|endoftext|> a<|endoftext|>b", "日本語 text 😀😀", "x" * 3000, "many words " * 900, "Plain words, twice: plain words.",
]


def test_ids_are_the_tokenizers(tokenizer, monkeypatch):
    library, encoder = Tokenizer.from_buffer(tokenizer), WordEncoder(tokenizer)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [i.tolist() for i in encoder.encode(TEXTS)] == expected
    monkeypatch.setattr(sequence_packing, "_BATCH_CHARS", 50)
    monkeypatch.setattr(sequence_packing, "_KEPT_WORDS", 3)
    assert [i.tolist() for i in encoder.encode(TEXTS * 2)] == expected * 2


def test_knapsack_finds_the_best_filling():
    rnd = random.Random(4)
    sizes = np.array([3, 7, 11, 16, 29])
    prices = np.array([size + rnd.random() * 5 for size in sizes])
    plain = [0.0] * 41
    for c in range(1, 41):
        plain[c] = max([plain[c - 1]] + [plain[c - s] + p for s, p in zip(sizes, prices) if s <= c])
        pieces = np.array(knapsack(sizes, prices, c))
        assert (pieces * sizes).sum() <= c and np.isclose((pieces * prices).sum(), plain[c])


def check_plan(counts):
    """Every piece has its own place, and bins have no gaps; returns the number of bins."""
    plan = pack(counts)
    sizes = np.repeat(np.arange(len(counts)), counts)
    numbers = np.concatenate([np.arange(n) for n in counts])
    bins, offsets = plan.place(sizes, numbers)
    order = np.lexsort((offsets, bins))
    bins, offsets, sizes = bins[order], offsets[order], sizes[order]
    fresh = np.append(True, bins[1:] != bins[:-1])[: len(bins)]
    assert (offsets[fresh] == 0).all() and (offsets[1:] == (offsets + sizes)[:-1])[~fresh[1:]].all()
    assert (offsets + sizes).max(initial=0) <= len(counts) - 1 and fresh.sum() == plan.total == bins.max(initial=-1) + 1
    return plan.total


def counts_of(capacity, **pieces):
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in pieces.items():
        counts[int(size[1:])] = n
    return counts


def test_few_bins():
    rng = np.random.default_rng(5)
    many = np.bincount(np.minimum(rng.geometric(0.002, 20_000), 4096), minlength=4097)
    for counts, waste in ((many, 0.002), (counts_of(64, _64=9), 0), (counts_of(64, _40=9, _24=9), 0), (counts_of(64), 0), (counts_of(1, _1=5), 0)):
        least = -(-(counts * np.arange(len(counts))).sum() // (len(counts) - 1))
        assert least <= check_plan(counts) <= least * (1 + waste) + (waste > 0)


def test_better_than_largest_first_where_that_is_wasteful():
    counts = counts_of(100, _34=300, _33=300, _51=100, _26=200, _23=200)
    assert check_plan(counts) < 0.95 * sum(bins for _, bins in fill_rest(Pieces(counts)))


def test_the_program_places_nearly_all_and_no_more():
    sizes, counts = np.array([23, 26, 33, 34, 51]), np.array([200, 200, 300, 300, 100])
    solution = fractional(sizes, counts, 100)
    placed = sum(np.array(c) * times for c, times in solution.items())
    assert all(c @ sizes <= 100 for c in map(np.array, solution))
    assert (placed <= counts + 1e-6).all() and (placed > 0.9 * counts).all()


def test_documents_come_back_whole(spark, tokenizer):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (2**60 + 1, "large id", 0), (3, " ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    packed = packed_pieces(docs, tokenizer, 64, 1)
    parts = packed.collect()
    library = Tokenizer.from_buffer(tokenizer)
    whole = {}
    for p in sorted(parts, key=lambda p: (p.doc_id or -1, p.piece)):
        ids = np.frombuffer(p.ids, np.int32).tolist()
        assert len(ids) == p.length and (p.doc_id == 3 or p.start == len(whole.get(p.doc_id, [])) == 64 * p.piece)
        whole[p.doc_id] = whole.get(p.doc_id, []) + ids
    for doc, text, _ in rows[:-1]:
        assert whole[doc] == (library.encode(text or "", add_special_tokens=False).ids + [1]) * (2 if doc == 3 else 1)
    tokens = sum(p.length for p in parts)
    assert len({p.sequence_id for p in parts}) <= tokens // 64 + 2
    for s in sequences(packed).collect():
        own = sorted((p for p in parts if p.sequence_id == s.sequence_id), key=lambda p: p.offset)
        assert s.ids == b"".join(p.ids for p in own) and len(s.ids) <= 4 * 64 and s.offsets == [p.offset for p in own]


def test_no_documents(spark, tokenizer):
    assert packed_pieces(spark.createDataFrame([], "doc_id long, text string"), tokenizer, 64, 1).count() == 0
