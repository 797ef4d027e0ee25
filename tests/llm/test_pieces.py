import os
import random

import pytest
import sentencepiece

from slicestat.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_and_text_match_the_library(model):
    library, mine = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    rnd = random.Random(1)
    texts = ["", " ", "a\n", "▁x ▁▁", "\x00é😀日本語", "a" * 3000, "=" * 999, "<s> <0x0A>", " " * 70, "\r\n"]
    for parts in ("abcehlinorst ▁=*#é日\n", "ab ", ["the", "ing", "er", " ", "  ", "tion", "\n"]):
        texts += ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 60))) for _ in range(1500)]
    ids = mine.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert [mine.decode(i) for i in ids] == [library.decode(i.tolist()) for i in ids]


def test_forgotten_units_are_encoded_again(model, monkeypatch):
    monkeypatch.setattr(pieces, "_KEPT_UNITS", 2)
    monkeypatch.setattr(pieces, "_BATCH_CHARS", 10)
    mine = pieces.PieceModel(model)
    assert len({tuple(mine.encode([t])[0]) for t in ["some words here"] * 5}) == 1


def test_columns(spark, model):
    rows = [(1, "Some text, twice."), (1, "Some text, twice."), (2, None), (3, ""), (4, "long " * 30_000)]
    df = spark.createDataFrame(rows, "ids long, text string")
    tokens = df.select("text", pieces.encode("text", model).alias("t"))
    assert tokens.where(pieces.decode("t", model) != tokens.text).count() == 0
    assert sorted(len(r.t) for r in tokens.collect())[:2] == [0, 0]
    assert df.limit(0).select(pieces.encode("text", model)).count() == 0
    both = pieces.encode_and_decode(df, model, "both").withColumn("t", pieces.encode("text", model))
    assert both.where("both.ids = t and both.text = coalesce(text, '')").count() == len(rows)
