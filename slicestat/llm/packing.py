"""Pack token ids of documents into sequences of one length.

Documents longer than a sequence are split without loss. The parts are placed by best fit,
longest first: a segment tree over free capacities finds the fullest sequence that still has
room. Documents are packed in chunks of bounded size where they are read, so nothing is
shuffled and no document waits for another task; a chunk leaves at most a few sequences
partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from slicestat.llm.arrays import ranges_of_size
from slicestat.llm.pieces import piece_model

CHUNK_CHARS = 1 << 23
PACKED_SCHEMA = (
    "doc_ids array<long>, doc_starts array<int>, segment_ends array<int>, ids array<int>, positions array<int>")


class CapacityTree:
    """Open sequences by free capacity; finds the smallest capacity that is large enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, sequence: int, capacity: int) -> None:
        self.at[capacity].append(sequence)
        self._count(capacity, 1)

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.open[node] += change
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the best (sequence, capacity) for ``size``, or nothing."""
        node = self.leaves + size
        while not self.open[node]:
            while node & 1:  # a right child: the next larger capacities lie above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.at[capacity].pop(), capacity


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of ``sizes`` by sequence; sizes are 1 to ``length``."""
    tree, sequences = CapacityTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence, capacity = tree.take(sizes[i]) or (len(sequences), length)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if capacity > sizes[i]:
            tree.add(sequence, capacity - sizes[i])
    return sequences


def pack(doc_ids: list[int | None], tokens: list[np.ndarray], length: int, padding: int) -> pd.DataFrame:
    """Packed sequences of one chunk, as rows of PACKED_SCHEMA."""
    parts = [(d, s, t[s : s + length]) for d, t in zip(doc_ids, tokens) for s in range(0, len(t), length)]
    rows = []
    for sequence in best_fit_decreasing([len(p[2]) for p in parts], length):
        chosen = [parts[i] for i in sequence]
        ends = np.cumsum([len(ids) for *_, ids in chosen])
        ids, positions = np.full(length, padding, np.int32), np.zeros(length, np.int32)
        ids[: ends[-1]] = np.concatenate([ids for *_, ids in chosen])
        positions[: ends[-1]] = np.concatenate([np.arange(len(ids)) for *_, ids in chosen])
        rows.append(([d for d, *_ in chosen], [s for _, s, _ in chosen], ends.astype(np.int32), ids, positions))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED_SCHEMA.split(", ")])


def packed_sequences(docs: DataFrame, model: bytes, length: int, padding: int = 0) -> DataFrame:
    """All documents (doc_id, text) as rows of ``length`` token ids, filled up with ``padding``.

    Per row: doc_ids and doc_starts say which document each segment comes from and at which of
    its tokens it starts; segment_ends are cumulative lengths; positions count from zero in
    every segment. Null and empty texts have no tokens and so no segment.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = list(batch["text"])
            ids = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for a, b in ranges_of_size([len(t or "") for t in texts], CHUNK_CHARS):
                yield pack(ids[a:b], piece_model(model).encode(texts[a:b]), length, padding)

    return docs.select("doc_id", "text").mapInPandas(run, PACKED_SCHEMA)
