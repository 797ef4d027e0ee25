import random
import re

from pyspark.sql import functions as F

from slicestat.llm.quality_rules import Rule, compile_rules, judge


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_counts(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n", "a", "a b", "x x x x", "A\n\na\x0bb\nA\n \n", "é😀 #|# <b>", "word " * 20_000]
    texts += ["".join(rnd.choice(["a", "b", "cc", " ", " ", "\n", "\t", "*"]) for _ in range(rnd.randint(1, 80))) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "quality long, text string").withColumnRenamed("quality", "n")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = judge(df).select("n", *[f"quality.measures.{c}" for c in names], "quality.base_failed").collect()
    for r in rows:
        expected = plain(texts[r.n]) if len(texts[r.n] or "") < 1000 else (20_000, 80_000, 0, 0, 20_000)
        assert tuple(r)[1:6] == expected, texts[r.n]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    assert judge(df.limit(0)).count() == 0


def test_verdicts(spark):
    prose = " ".join(f"the w{i} of" for i in range(40))
    texts = {"good": prose, "symbols": prose.replace(" of", " #$%"), "no stop words": " ".join(f"w{i}" for i in range(90)), "short": "the end"}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    assert {r.name for r in judge(df).where("quality.kept").collect()} == {"good"}


def test_rules_compile_to_one_expression(spark):
    found = spark.range(1).select(F.struct(F.lit(3).alias("a"), F.lit(0).alias("b"), F.lit(2).alias("c")).alias("m"))
    for rule, expected in ((Rule("a", "c", 1, 2), True), (Rule("a", "c", 0, 1), False), (Rule("a", "b", 0, 1), True)):
        assert found.select(compile_rules(F.col("m"), (rule,))).first()[0] is expected
