import random

import xxhash
from pyspark.sql import functions as F

from slicestat.llm.components import connected_components
from slicestat.llm.simhash import close_pairs, fingerprint, near_duplicates


def plain_fingerprint(text, n):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most two differing bits, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if label[b] < label[a] and (x ^ y).bit_count() <= 2:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_matches_plain_votes():
    texts = [None, "", " \n\t", "One", "a B", "É é Ü a b c a b c a b c", "x y z\x0bw", "tie tie tie tie"]
    rnd = random.Random(3)
    texts += [" ".join(rnd.choice("abcdefg") for _ in range(rnd.randint(1, 40))) for _ in range(50)]
    for t in texts:
        assert fingerprint(t, 3) % (1 << 64) == plain_fingerprint(t, 3)


def test_groups_match_all_pairs(spark):
    rnd = random.Random(5)
    base = [rnd.choice("abcdefghij") * 3 for _ in range(400)]
    texts = ["", None, "  ", "One", "one"]
    for _ in range(60):
        words = list(base)
        words[rnd.randrange(400)] = "other"
        texts.append(" ".join(words))
    texts += [" ".join(rnd.choice("klmnopq") * 2 for _ in range(30)) for _ in range(40)]
    rows = [(i * 7 % 1009, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, component_id int")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 2).collect()}
    assert got == plain_groups({i: plain_fingerprint(t, 3) for i, t, *_ in rows})


def test_crowded_buckets_lose_no_pair(spark):
    rnd = random.Random(9)
    prints = sorted({rnd.getrandbits(12) << 50 for _ in range(300)} | {rnd.getrandbits(64) for _ in range(50)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "print long")
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    for crowded in (5, 1000):
        assert {tuple(r) for r in close_pairs(df, 2, crowded).collect()} == expected


def test_chain_gets_one_label(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a long, b long")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty, 3, 2).count() == 0
    twice = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(twice, 3, 2).select(F.col("component_id")).collect()] == [4, 4, 4]
