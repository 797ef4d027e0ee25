"""Bin packing by a configuration linear program over the histogram of sizes.

A configuration is a way to fill one bin. The program asks for the fewest bins, in fractions of
configurations, that hold all pieces. It is solved by multiplicative weights: each size has a price
that falls as its pieces are placed, and a knapsack table finds the configuration worth most at the
present prices. Sizes are rounded up to a grid for this, so that the table stays small.

Rounding keeps whole multiples of the configurations. Each is made of real pieces, but for the
smallest, in whose place come the largest pieces that fit, so that the grid wastes no space. The remaining pieces are packed
largest first in the same way. The work depends on the number of distinct sizes, not on that of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A bin's capacity on the grid, at most.
GRID = 256
ROUNDS = 3_000
#: Pieces of at most this part of a bin are left out of the program; they fill what others leave over.
SMALL = 12
#: The share of a size's pieces that one round places at most, and how strongly its price falls then.
STEP = 0.1


def knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """Pieces of each size, any number of them, that are worth most together in one bin.

    ``sizes`` ascend and prices are positive.
    """
    worth, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    for free in range(1, capacity + 1):
        if n := fitting[free]:
            value = worth[free - sizes[:n]] + prices[:n]
            best = value.argmax()
            worth[free], first[free] = value[best], best
    pieces, free = [0] * len(sizes), capacity
    while first[free] >= 0:
        pieces[first[free]] += 1
        free -= sizes[first[free]]
    return pieces


def fractional(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """How often to use which configuration (pieces of each size), in fractions.

    Together they place no more pieces of a size than there are, and nearly all.
    """
    placed = np.zeros(len(sizes))
    solution: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        prices = sizes * np.exp(placed.min() - placed)
        configuration = tuple(knapsack(sizes, prices, capacity))
        used = np.array(configuration) / counts
        times = STEP / used.max()
        placed += times * used
        solution[configuration] = solution.get(configuration, 0.0) + times
    return {c: times / placed.max() for c, times in solution.items()}


class Pieces:
    """Pieces not yet packed, by size."""

    def __init__(self, counts: np.ndarray):
        self.left, self.capacity = counts.tolist(), len(counts) - 1
        self.present = sum(1 << s for s, n in enumerate(self.left) if n and s)

    def largest(self, most: int, taken: dict[int, int], least: int = 1) -> int:
        """The largest size from ``least`` to ``most`` with a piece beside those taken; 0 if there is none."""
        fits = self.present & ((1 << (most + 1)) - 1)
        while fits and (size := fits.bit_length() - 1) >= least:
            if self.left[size] > taken.get(size, 0):
                return size
            fits ^= 1 << size
        return 0

    def fill(self, taken: dict[int, int], most: int | None = None) -> tuple[tuple[tuple[int, int], ...], int]:
        """Fill a bin that holds ``taken`` up with the largest pieces that fit, and make equal bins at once."""
        free = self.capacity - sum(s * n for s, n in taken.items())
        while free and (size := self.largest(free, taken)):
            more = min(free // size, self.left[size] - taken.get(size, 0))
            taken[size] = taken.get(size, 0) + more
            free -= more * size
        times = min(self.left[s] // n for s, n in taken.items())
        times = times if most is None else min(times, most)
        for s, n in taken.items():
            self.left[s] -= times * n
            if not self.left[s]:
                self.present ^= 1 << s
        return tuple(taken.items()), times


def fill_rest(pieces: Pieces) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Pack all pieces largest first, as (configuration, bins)."""
    out = []
    while pieces.present:
        out.append(pieces.fill({}))
    return out


def configurations(counts: np.ndarray) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Bins for all pieces, as (configuration, bins); a configuration lists sizes and their pieces."""
    pieces, unit = Pieces(counts), -(-(len(counts) - 1) // GRID)
    grid = -(-np.arange(len(counts)) // unit)
    by_grid = np.bincount(grid, counts)
    sizes = np.flatnonzero(by_grid)
    sizes = sizes[sizes * SMALL > len(by_grid)]
    solution = fractional(sizes, by_grid[sizes], (len(counts) - 1) // unit) if len(sizes) else {}
    out = []
    for configuration, times in solution.items():
        whole = int(times + 1e-9)
        while whole:
            taken: dict[int, int] = {}
            # The smallest piece is left to ``fill``, which finds one that uses up the space.
            for size in np.repeat(sizes, configuration)[1:][::-1].tolist():
                if own := pieces.largest(size * unit, taken, (size - 1) * unit + 1):
                    taken[own] = taken.get(own, 0) + 1
            taken = taken or {size: 1 for size in [pieces.largest(pieces.capacity, {})] if size}
            if not taken:
                break
            out.append(pieces.fill(taken, whole))
            whole -= out[-1][1]
    return out + fill_rest(pieces)


@dataclass(frozen=True)
class Plan:
    """Where the pieces of each size go: runs of equal bins, ordered by size.

    Run ``i`` places the pieces of its size from number ``begins[i]`` on, ``each[i]`` to a bin,
    into bins from ``bins[i]`` on, beginning at ``offsets[i]``.
    """

    bins: np.ndarray
    offsets: np.ndarray
    each: np.ndarray
    begins: np.ndarray
    #: The runs of size s are those from runs[s] to runs[s + 1].
    runs: np.ndarray
    total: int

    def place(self, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of pieces, given the size of each and its number among those of that size."""
        big = np.int64(1) << 40
        keys = np.repeat(np.arange(len(self.runs) - 1), np.diff(self.runs)) * big + self.begins
        run = np.searchsorted(keys, sizes * big + numbers, side="right") - 1
        within = numbers - self.begins[run]
        return self.bins[run] + within // self.each[run], self.offsets[run] + within % self.each[run] * sizes


def pack(counts: np.ndarray) -> Plan:
    """Pack pieces into few bins; ``counts`` is by size, from 0 to the capacity of a bin."""
    rows, bins = [], 0
    for configuration, times in configurations(counts):
        offset = 0
        for size, n in configuration:
            rows.append((size, bins, offset, n, n * times))
            offset += size * n
        bins += times
    rows.sort()
    size, first, offsets, each, pieces = np.array(rows, np.int64).reshape(-1, 5).T
    runs = np.searchsorted(size, np.arange(len(counts) + 1))
    before = np.cumsum(pieces) - pieces
    begins = before - np.repeat(before[runs[:-1][np.diff(runs) > 0]], np.diff(runs)[np.diff(runs) > 0])
    return Plan(first, offsets, each, begins, runs, bins)
