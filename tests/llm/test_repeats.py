import random

from slicestat.llm.repeats import REPEAT, joined_ranges, without_repeats


def plain(docs):
    """What stays of each text, found by looking up every window."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - REPEAT + 1):
            window = data[i : i + REPEAT]
            if window in seen:
                gone[i : i + REPEAT] = b"\1" * REPEAT
            seen.add(window)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return out


def check(spark, docs):
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, start int")
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(df).collect()}
    assert got == plain(docs)


def test_matches_lookup_of_every_window(spark):
    rnd = random.Random(3)
    prose = lambda n: "".join(rnd.choice("abcdé ") for _ in range(n))
    passages = [prose(rnd.randint(60, 400)) for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [rnd.choice(passages) if rnd.random() < 0.5 else prose(rnd.randint(0, 150)) for _ in range(rnd.randint(1, 6))]
        docs.append((i * 37 % 101, "".join(parts)))
    near = prose(900)
    for i in range(10):
        at = rnd.randrange(900)
        docs.append((200 + i, near[:at] + "#" + near[at + 1 :]))
    check(spark, docs)


def test_periodic_short_and_odd_texts(spark):
    check(spark, [(1, "a" * 500), (2, "a" * 99), (3, "a" * 100), (4, None), (5, ""), (6, "ab" * 300), (7, "b" + "ab" * 80), (8, "é" * 70)])


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_overlapping_ranges_are_joined(spark):
    rnd = random.Random(2)
    ranges = [(d, s, s + rnd.randint(1, 30)) for d in range(5) for s in (rnd.randint(0, 400) for _ in range(30))]
    got = joined_ranges(spark.createDataFrame(ranges, "doc_id long, start int, end int")).collect()
    for d, found in got:
        assert {x for r in found for x in range(r.start, r.end)} == {x for i, s, e in ranges if i == d for x in range(s, e)}
        ends = sorted((r.start, r.end) for r in found)
        assert all(end < start for (_, end), (start, _) in zip(ends, ends[1:]))
    assert len(got) == 5
