"""Document quality by perplexity under a character n-gram model of trusted text.

The model is interpolated Kneser-Ney with the three modified discounts. Spark counts the
n-grams of all trusted text and derives every probability with joins. For scoring, the table
is written as shards of bounded size, sorted by hash; a task looks up the distinct n-grams of
its documents in one shard after the other, so neither texts nor counts are shuffled and no
task holds the whole model. Documents are judged against the perplexities of held-out trusted
documents in their own language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs as stores
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicestat.config import run_folder
from slicestat.llm.arrays import SubstringHashes, ranges_of_size
from slicestat.plans.tables import materialise

ORDER = 4
SHARD_ROWS = 2_000_000
#: Fences around the quartiles of trusted documents, in quartile distances.
FENCE = 3.0
#: A mean over few characters is uncertain: this, divided by the root of their number, is allowed on top.
SHORT_TEXT = 4.5
_START = "\x02"
_BATCH_CHARS = 1 << 21
_CONTEXT = np.uint64(0xA24BAED4963EE407)


def _flat(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts, each after ORDER - 1 start marks, and the text lengths.

    Letters are lower-cased and white space becomes single spaces.
    """
    clean = [" ".join((t or "").lower().split()) for t in texts]
    joined = "".join(_START * (ORDER - 1) + t for t in clean)
    return np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), np.array([len(t) for t in clean], np.int64)


def _ends(lengths: np.ndarray) -> np.ndarray:
    """Where the n-gram of every character of every text ends."""
    skipped = np.repeat(np.arange(1, len(lengths) + 1) * (ORDER - 1), lengths)
    return skipped + np.arange(1, lengths.sum() + 1)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, counted = list(batch["text"]), []
        for a, b in ranges_of_size([len(t or "") for t in texts], _BATCH_CHARS):
            codes, lengths = _flat(texts[a:b])
            ends = _ends(lengths)
            _, first, n = np.unique(SubstringHashes(codes).of(ends - ORDER, ends), return_index=True, return_counts=True)
            text = codes.tobytes().decode("utf-32-le")
            counted.append(pd.DataFrame({"gram": [text[e - ORDER : e] for e in ends[first].tolist()], "n": n}))
        yield pd.concat(counted).groupby("gram", as_index=False)["n"].sum()


def _discount(counts: DataFrame) -> Column:
    """What to take from each count: Chen and Goodman's estimate for 1, 2 and more."""
    row = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    n = [0, *row]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.0
    taken = [min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.1), k - 0.1) if n[k] else 0.5 for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])


def estimate(counts: DataFrame) -> tuple[DataFrame, float]:
    """Log probabilities from counts (gram, n) of full length: (gram, weight, is_context).

    Rows that are no context hold the interpolated log probability of the gram's last
    character; context rows hold the log of the mass that is passed on to the shorter context.
    Shorter grams count the different characters before them. Also returns the log
    probability of a character never seen.
    """
    levels = {ORDER: materialise(counts)}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = materialise(levels[size + 1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(F.count("*").alias("n")))
    uniform = 1.0 / (levels[1].count() + 1)
    unseen, lower, rows = np.log(uniform), None, []
    for size in range(1, ORDER + 1):
        grams = levels[size].withColumn("taken", _discount(levels[size])).withColumn("context", F.substring("gram", 1, size - 1))
        contexts = materialise(
            grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("passed")))
        if lower is None:
            passed = contexts.select("passed").first()
            unseen = float(np.log(passed[0] * uniform)) if passed else float(unseen)
            grams = grams.withColumn("shorter", F.lit(uniform))
        else:
            shorter = lower.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
            grams = grams.withColumn("suffix", F.substring("gram", 2, size - 1)).join(shorter, "suffix")
            rows.append(contexts.select(F.col("context").alias("gram"), F.log("passed").alias("weight"), F.lit(True).alias("is_context")))
        lower = materialise(grams.join(contexts, "context").select(
            "gram", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("passed") * F.col("shorter")).alias("p")))
        rows.append(lower.select("gram", F.log("p").alias("weight"), F.lit(False).alias("is_context")))
    return reduce(DataFrame.union, rows), unseen


def _key(gram: str, is_context: str) -> Column:
    @F.pandas_udf("long")
    def of(grams: pd.Series, contexts: pd.Series) -> pd.Series:
        lengths = grams.str.len().to_numpy(np.int64)
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
        hashes = SubstringHashes(codes).of(ends - lengths, ends)
        return pd.Series(np.where(contexts, hashes * _CONTEXT, hashes).view(np.int64))

    return of(gram, is_context)


@lru_cache(maxsize=2)
def _shard(folder: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    store, root = stores.FileSystem.from_uri(folder)
    rows = pq.read_table(f"{root}/{name}", filesystem=store)
    return rows["key"].to_numpy(), rows["weight"].to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """Shards of a written model, in a folder that all executors share."""

    folder: str
    unseen: float

    def _weights(self, keys: np.ndarray) -> np.ndarray:
        """The weight of each key; not a number where the model has none."""
        out = np.full(len(keys), np.nan)
        store, root = stores.FileSystem.from_uri(self.folder)
        for info in store.get_file_info(stores.FileSelector(root)):
            if info.base_name.endswith(".parquet"):
                known, weights = _shard(self.folder, info.base_name)
                if len(known):
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    out = np.where(known[at] == keys, weights[at], out)
        return out

    def surprise(self, texts: list[str | None]) -> np.ndarray:
        """Mean negative log probability of a character, by text; 0 for texts without any."""
        out = np.zeros(len(texts))
        for a, b in ranges_of_size([len(t or "") for t in texts], _BATCH_CHARS):
            codes, lengths = _flat(texts[a:b])
            ends, hashes = _ends(lengths), SubstringHashes(codes)
            _, first, which = np.unique(hashes.of(ends - ORDER, ends), return_index=True, return_inverse=True)
            last = ends[first]
            sizes = range(ORDER, 0, -1)
            grams = [hashes.of(last - n, last) for n in sizes]
            contexts = [hashes.of(last - n, last - 1) * _CONTEXT for n in sizes]
            weights = self._weights(np.concatenate(grams + contexts).view(np.int64)).reshape(2, ORDER, len(last))
            total = np.full(len(last), self.unseen)
            for p, passed in zip(weights[0][::-1], weights[1][::-1]):
                shorter = total + np.where(np.isnan(passed), 0.0, passed)
                total = np.where(np.isnan(p), shorter, p)
            row = np.repeat(np.arange(b - a), lengths)
            out[a:b] = -np.bincount(row, total[which], b - a) / np.maximum(lengths, 1)
        return out


def train(trusted: DataFrame) -> LanguageModel:
    """Count and estimate over all of ``trusted`` (text) and write the shards."""
    counts = trusted.select("text").mapInPandas(_count_grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows, unseen = estimate(counts)
    rows = materialise(rows.where("gram != ''").select(_key("gram", "is_context").alias("key"), "weight"))
    folder = run_folder(trusted.sparkSession, "language-model")
    rows.repartition(1 + rows.count() // SHARD_ROWS).sortWithinPartitions("key").write.parquet(folder)
    return LanguageModel(folder, unseen)


def surprise(text: Column | str, model: LanguageModel) -> Column:
    """Log perplexity per character of a whole text."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.surprise(list(texts)))

    return of(text)


def judge(docs: DataFrame, trusted: DataFrame, held_out: DataFrame) -> DataFrame:
    """doc_id, perplexity, most (the limit of its language) and kept of every document.

    ``docs`` has doc_id, text and lang; ``trusted`` and ``held_out`` name trusted documents by
    doc_id, to learn from and to set limits by. A limit lies FENCE quartile distances above the
    upper quartile of held-out log perplexities of the language, or of all held-out documents
    where the language has none, and higher for short texts. Null and empty texts have perplexity 1 and are kept; without
    held-out documents everything is kept.
    """
    model = train(docs.select("doc_id", "text").join(trusted.select("doc_id").hint("merge"), "doc_id", "left_semi"))
    scores = materialise(docs.select("doc_id", "lang", F.length("text").alias("size"), surprise("text", model).alias("surprise")))
    known = scores.join(held_out.select("doc_id"), "doc_id", "left_semi")
    quartiles = F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.75)), 10_000)
    limit = lambda q: q[1] + FENCE * (q[1] - q[0])
    overall = known.agg(limit(quartiles)).first()[0]
    limits = materialise(known.groupBy("lang").agg(limit(quartiles).alias("limit")).where("lang is not null"))
    most = F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf"))) + SHORT_TEXT / F.sqrt(F.greatest("size", F.lit(1)))
    return scores.join(limits, "lang", "left").select(
        "doc_id", F.exp("surprise").alias("perplexity"), F.exp(most).alias("most"), (F.col("surprise") <= most).alias("kept"))
