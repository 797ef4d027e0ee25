"""Pack the token ids of all documents into as few sequences of one length as possible.

Documents are tokenised where they are read, and only those longer than a sequence are cut. How
many pieces there are of each length is all that planning needs: ``configurations`` turns these
counts into a plan, which places any piece by its length and its number among those of that length.
No piece waits for another, and no text is shuffled.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slicestat.llm.arrays import flat_ranges, ranges_of_size
from slicestat.llm.configurations import Plan, pack
from slicestat.plans.tables import stored

_BATCH_CHARS = 1 << 21
_WORDS_AT_ONCE = 10_000
#: Encoded words are kept for later batches until there are more than these.
_KEPT_WORDS = 500_000


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins characters across a space.

    Every distinct stretch between spaces is given to the tokenizer once.
    """

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = defaultdict(count().__next__)
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text, without special ones around it; none for an empty or null text."""
        for a, b in ranges_of_size([len(t or "") for t in texts], _BATCH_CHARS):
            if len(self._known) > _KEPT_WORDS:
                self._forget()
            known, before, rows = self._known, len(self._known), []
            for text in texts[a:b]:
                words = text.replace("\n", " ").split(" ") if text else []
                rows.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            fresh, ids, lengths = islice(known, before, None), [self._ids], []
            while words := list(islice(fresh, _WORDS_AT_ONCE)):
                found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
                lengths += map(len, found)
                ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            self._ids = np.concatenate(ids)
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths, dtype=np.int64)])
            for row in rows:
                starts = self._starts[row]
                yield self._ids[flat_ranges(starts, self._starts[row + 1] - starts)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: bytes) -> WordEncoder:
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: bytes, length: int, end: int) -> DataFrame:
    """The token ids of documents (doc_id, text), each followed by ``end``, in pieces of at most ``length``.

    Ids are little-endian 32-bit numbers. ``task`` and ``number`` count pieces of one length.
    """
    ended = np.array([end], np.int32)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, texts = [], list(batch["text"])
            for row, ids in enumerate(word_encoder(tokenizer).encode(texts)):
                ids = np.concatenate([ids, ended])
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    rows.append((row, piece, start, len(part), seen[len(part)], part.tobytes()))
                    seen[len(part)] += 1
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "number", "ids"])
            yield out.assign(doc_id=batch["doc_id"].array[out.pop("row")], task=task)

    # As text, since pandas would turn ids beside a null into floating numbers.
    texts = docs.select(F.col("doc_id").cast("string"), "text")
    schema = "piece int, start long, length long, number long, ids binary, doc_id string, task int"
    return texts.mapInPandas(run, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def _placing(plan: Plan):
    @F.pandas_udf("sequence_id long, offset long")
    def of(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequences, offsets = plan.place(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    return of


def packed_pieces(docs: DataFrame, tokenizer: bytes, length: int, end: int) -> DataFrame:
    """Where every piece of every document (doc_id, text) goes, with its token ids.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length, ids (binary,
    little-endian 32-bit numbers), sequence_id and offset. The pieces of a sequence follow each
    other without gaps. Null and empty texts give one piece that holds only ``end``; repeated rows
    and rows without a doc_id are packed like any other; no documents give no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, end))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    earlier = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    per_task = stored(per_task.select("length", "task", "pieces", F.coalesce(earlier, F.lit(0)).alias("earlier")))
    counts = np.zeros(length + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row.length] = row.pieces
    place = _placing(pack(counts))("length", F.col("number") + F.col("earlier"))
    placed = pieces.join(per_task.drop("pieces"), ["length", "task"]).withColumn("place", place)
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (binary), doc_ids and the offset of each piece."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    whole = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda so_far, p: F.concat(so_far, p["ids"]))
    return whole.select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets"))
