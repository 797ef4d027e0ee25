"""SentencePiece encoding and decoding with vectorised merge rounds.

Texts are split where no piece can cross, before each run of spaces, and every distinct unit is
encoded once. All units lie behind each other in one flat array of symbols. A round
finds each unit's best-ranked pair, merges its leftmost occurrences in all units at once and
closes the gaps; units without a pair left drop out, until none remains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicestat.llm.arrays import flat_ranges, ranges_of_size

SPACE = "▁"
_NO_PAIR = np.int64(1 << 40)
_SYMBOLS = 1 << 22
_BATCH_CHARS = 1 << 20
#: Encoded units are kept for later batches until there are more than these.
_KEPT_UNITS = 200_000


class PieceModel:
    """A BPE model with byte fallback, an identity normaliser and a leading space.

    Symbols are piece ids; a character that is no piece by itself is the number of pieces plus
    its code point.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.vocab_size()
        ids = range(self.size)
        self.bytes = np.full(256, -1, np.int64)
        self.surface = [b""] * self.size
        normal = []
        for i in ids:
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes[value], self.surface[i] = i, bytes([value])
            elif library.is_unknown(i):
                self.surface[i] = library.decode([i]).encode()
            elif not library.is_control(i):
                self.surface[i] = piece.replace(SPACE, " ").encode()
                if not library.is_unused(i):
                    normal.append(i)
        if (self.bytes < 0).any():
            raise ValueError("the model needs a piece for every byte")
        pieces = {library.id_to_piece(i): i for i in normal}
        self.characters = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        # Scores as ranks: 0 is merged first, equal scores share a rank.
        scores = np.array([library.get_score(i) for i in normal])
        ranks = dict(zip(normal, np.unique(-scores, return_inverse=True)[1].tolist()))
        symbol = lambda s: int(self.characters[ord(s)]) if len(s) == 1 else pieces.get(s)
        pairs = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * _SYMBOLS + right, ranks[i], i))
        pairs.sort()
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        # A piece inside a longer one of better rank: its merge can open a better pair, so it
        # must be merged one occurrence at a time.
        self.alone = np.zeros(len(normal) + 1, bool)
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                for part in (piece[:cut], piece[cut:]):
                    if part in pieces and ranks[pieces[part]] >= ranks[i] and len(part) > 1:
                        self.alone[ranks[pieces[part]]] = True
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self._forget()
        self.unit = re.compile(r"(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of pairs; _NO_PAIR where the two don't make a piece."""
        keys = left * _SYMBOLS + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        hit = self.pairs[at] == keys
        return np.where(hit, self.ranks[at], _NO_PAIR), self.merged[at]

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units behind each other, and the number of ids of each."""
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        symbols = self.characters[codes]
        unit = np.repeat(np.arange(len(units)), list(map(len, units)))
        last = np.append(unit[1:] != unit[:-1], True) if len(unit) else np.zeros(0, bool)
        rank = np.full(len(symbols), _NO_PAIR)
        piece = np.zeros(len(symbols), np.int64)
        at = np.flatnonzero(~last)
        rank[at], piece[at] = self._look_up(symbols[at], symbols[at + 1])
        done_symbols, done_units = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(rank, starts)
            open_units = best < _NO_PAIR
            keep = np.repeat(open_units, lengths)
            done_symbols.append(symbols[~keep])
            done_units.append(unit[~keep])
            symbols, unit, last, rank, piece = (x[keep] for x in (symbols, unit, last, rank, piece))
            if not len(symbols):
                break
            best, lengths = best[open_units], lengths[open_units]
            hits = np.flatnonzero(rank == np.repeat(best, lengths))
            # In a run of overlapping hits every other one is taken, from the left.
            fresh = np.append(True, hits[1:] != hits[:-1] + 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            taken = (np.arange(len(hits)) - run) % 2 == 0
            first = np.append(True, unit[hits[1:]] != unit[hits[:-1]])
            hits = hits[taken & (first | ~self.alone[rank[hits]])]
            symbols[hits] = piece[hits]
            last[hits] = last[hits + 1]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            changed = hits - np.arange(len(hits))
            symbols, unit, last, rank, piece = (x[stay] for x in (symbols, unit, last, rank, piece))
            beside = np.zeros(len(symbols), bool)
            beside[changed] = beside[changed[changed > 0] - 1] = True
            rank[beside] = _NO_PAIR
            changed = np.flatnonzero(beside & ~last)
            rank[changed], piece[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        symbols, unit = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_units, unit])
        symbols = symbols[np.argsort(unit, kind="stable")]
        counts = np.bincount(unit, minlength=len(units))
        return self._with_bytes(symbols, counts) if (symbols >= self.size).any() else (symbols, counts)

    def _with_bytes(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        encoded = [chr(s - self.size).encode() for s in symbols[unknown].tolist()]
        width = np.ones(len(symbols), np.int64)
        width[unknown] = [len(e) for e in encoded]
        out = np.repeat(symbols, width)
        starts = np.cumsum(width) - width
        out[flat_ranges(starts[unknown], width[unknown])] = self.bytes[np.frombuffer(b"".join(encoded), np.uint8)]
        ends = np.cumsum(np.append(0, width))
        bounds = np.cumsum(np.append(0, counts))
        return out, np.diff(ends[bounds])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, without begin or end ids; none for an empty or null text."""
        out: list[np.ndarray] = []
        for a, b in ranges_of_size([len(t or "") for t in texts], _BATCH_CHARS):
            if len(self._known) > _KEPT_UNITS:
                self._forget()
            known, rows = self._known, []
            before = len(known)
            for text in texts[a:b]:
                units = self.unit.findall(SPACE + text.replace(" ", SPACE)) if text else []
                rows.append(np.fromiter(map(known.__getitem__, units), np.int64, len(units)))
            ids, counts = self.encode_units(list(islice(known, before, None)))
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._counts = np.concatenate([self._counts, counts])
            starts = np.cumsum(self._counts) - self._counts
            out += [self._ids[flat_ranges(starts[r], self._counts[r])] for r in rows]
        return out

    def _forget(self) -> None:
        self._known: dict[str, int] = defaultdict(count().__next__)
        self._ids, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray | None) -> str:
        """The text of ``ids``: bytes join into characters, and the leading space goes."""
        text = b"".join(map(self.surface.__getitem__, [] if ids is None else ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode(text: Column | str, model: bytes) -> Column:
    """Token ids of a text, as array<int>, by the SentencePiece model whose file holds ``model``."""

    @F.pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(piece_model(model).encode(list(texts)), dtype=object)

    return of(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text that token ids stand for; null ids give an empty text."""

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series([piece_model(model).decode(r) for r in rows], dtype=object)

    return of(ids)


def encode_and_decode(docs: DataFrame, model: bytes, name: str = "coded") -> DataFrame:
    """``docs`` with a column ``name``: the token ids of its text and the text they stand for.

    Works through a few texts at a time, so that memory doesn't depend on how many rows come at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = piece_model(model)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            for a, b in ranges_of_size(sizes, _BATCH_CHARS):
                part = batch.slice(a, b - a)
                ids = machine.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                coded = pa.StructArray.from_arrays([lists, pa.array(map(machine.decode, ids), pa.string())], ["ids", "text"])
                yield pa.RecordBatch.from_arrays([*part.columns, coded], [*part.schema.names, name])

    coded = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("text", T.StringType())
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, coded)]))
