"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes of a text's word
shingles, so similar texts differ in few bits. Close fingerprints are found without comparing
all of them: two that differ in few bits agree in most of their blocks of bits, so equal
blocks bring candidates together. A table of Hamming distances to fixed pivot fingerprints
then discards most candidates (distances to the same pivot can't differ by more than the
fingerprints do), and the survivors are compared bit by bit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicestat.llm.components import connected_components
from slicestat.plans.tables import materialise

HASH_SEED = 42
PIVOTS = [xxhash.xxh64_intdigest(str(i), HASH_SEED) - (1 << 63) for i in range(16)]
CROWDED = 1_000
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a whole text; zero without words.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles vote again, and a
    text shorter than one shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - n + 1)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _masks(free: int, max_distance: int) -> list[int]:
    """Masks over the set bits of ``free``: numbers within ``max_distance`` agree on one at least."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    count = min(len(bits), max_distance + 2)
    blocks = [sum(bits[i::count]) for i in range(count)]
    return [sum(c) for c in combinations(blocks, count - max_distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(prints: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has one row per distinct ``print``. Buckets with more than ``crowded``
    fingerprints are divided again by the bits they don't share yet, so no bucket is compared
    as a whole beyond that size and none is left out.
    """
    everything = (1 << 64) - 1
    table = prints.select(
        "print", F.array(*[F.bit_count(F.col("print").bitwiseXOR(F.lit(p))).cast("tinyint") for p in PIVOTS]).alias("pivots"))
    keyed = table.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in _masks(everything, max_distance)])))
    found = []
    while True:
        keyed = keyed.withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "bits").count().where("count > 1")
        shared = materialise(keyed.join(sizes, ["mask", "bits"]))
        left, right = shared.where(F.col("count") <= crowded).alias("l"), shared.where(F.col("count") <= crowded).alias("r")
        apart = F.greatest(*[F.abs(F.col("l.pivots")[i] - F.col("r.pivots")[i]) for i in range(len(PIVOTS))])
        found.append(left.join(
            right,
            (F.col("l.mask") == F.col("r.mask")) & (F.col("l.bits") == F.col("r.bits")) & (F.col("l.print") < F.col("r.print"))
            & (apart <= max_distance)
            & (F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= max_distance),
        ).select(F.col("l.print").alias("a"), F.col("r.print").alias("b")))
        full = shared.where(F.col("count") > crowded)
        masks = [r.mask for r in full.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, found).distinct()
        finer = F.create_map(*[x for m in masks for x in (F.lit(m), F.array(*[
            F.lit(_signed((m | extra) & everything)) for extra in _masks(everything & ~m, max_distance)]))])
        keyed = full.select("print", "pivots", F.explode(finer[F.col("mask")]).alias("mask")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has doc_id and text (null: empty; empty texts share the fingerprint zero); other
    columns are ignored. Returns one row per input row: doc_id, print (signed 64 bits) and
    component_id, the smallest doc_id of its group. Copies meet as one fingerprint with a
    count, never as pairs.
    """
    of_docs = materialise(docs.select("doc_id", simhash("text", shingle_words).alias("print")))
    prints = materialise(of_docs.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(close_pairs(prints, max_distance)).withColumnRenamed("node", "print")
    labelled = materialise(prints.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print")))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = materialise(labelled.join(smallest, "label").select("print", "component_id"))
    return of_docs.join(groups, "print").select("doc_id", "print", "component_id")
