"""Event-time window assignment.

Windows are half-open ``[window_end - size, window_end)`` and end on a grid of
``origin + k * slide`` seconds. With no origin the grid is aligned to the epoch;
with an origin only windows ending after it exist (k >= 1). A record belongs to
every window whose bounds hold its event time: one for tumbling windows, up to
``ceil(size / slide)`` for sliding ones. Early windows whose nominal start is
before the epoch report a start of 0 but keep the full duration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


@dataclass(frozen=True)
class WindowSpec:
    """Window size and slide in whole seconds, with an optional grid origin."""

    size: int
    slide: int | None = None
    origin: int | None = None

    def __post_init__(self):
        if not isinstance(self.size, int) or self.size <= 0:
            raise ValueError(f"window size must be a positive integer, got {self.size!r}")
        slide = self.size if self.slide is None else self.slide
        if not isinstance(slide, int) or slide <= 0 or slide > self.size:
            raise ValueError(f"slide must be in (0, size]; got slide={slide!r}, size={self.size}")
        object.__setattr__(self, "slide", slide)
        if self.origin is not None and not isinstance(self.origin, int):
            raise ValueError(f"origin must be an integer epoch second, got {self.origin!r}")

    @property
    def tumbling(self) -> bool:
        return self.slide == self.size

    @property
    def phase(self) -> int:
        """An instant the grid passes through, in seconds."""
        return self.origin or 0

    @property
    def first_possible_end(self) -> int | None:
        """The first window's end if the grid starts at an origin."""
        return None if self.origin is None else self.origin + self.slide

    @property
    def copies(self) -> int:
        """Most windows one record can belong to."""
        return -(-self.size // self.slide)

    def first_end(self, t_us: Column) -> Column:
        """Smallest grid end strictly after the instant ``t_us`` (microseconds), in seconds."""
        o = F.lit(self.phase * MICROS)
        s = F.lit(self.slide * MICROS)
        return ((t_us - F.pmod(t_us - o, s) + s) / F.lit(MICROS)).cast("long")

    def last_end(self, t_us: Column) -> Column:
        """Largest grid end at or before ``t_us + size``, in seconds."""
        o = F.lit(self.phase * MICROS)
        s = F.lit(self.slide * MICROS)
        top = t_us + F.lit(self.size * MICROS)
        return ((top - F.pmod(top - o, s)) / F.lit(MICROS)).cast("long")

    def next_end_after(self, t: Column) -> Column:
        """Smallest grid end strictly after ``t`` whole seconds."""
        o = F.lit(self.phase)
        s = F.lit(self.slide)
        return t - F.pmod(t - o, s) + s


class WindowColumns(WindowSpec):
    """A WindowSpec whose size, slide and origin are columns, so that every row has its own.

    The columns hold values that were checked before; a null origin means none.
    """

    def __post_init__(self):
        pass

    @property
    def tumbling(self) -> bool:
        return False

    @property
    def phase(self) -> Column:
        return F.coalesce(self.origin, F.lit(0))


def window_start(spec: WindowSpec, end: Column) -> Column:
    """Window start for an end bound, clamped at 0 for windows that begin before the epoch."""
    return F.greatest(end - F.lit(spec.size), F.lit(0)).cast("long")


def assign_windows(df: DataFrame, spec: WindowSpec, time_col: str = "event_time") -> DataFrame:
    """Add ``window_end`` (epoch seconds): one row per record and window holding it."""
    t_us = F.unix_micros(F.col(time_col))
    if spec.tumbling:
        out = df.withColumn("window_end", spec.first_end(t_us))
    else:
        ends = F.sequence(spec.first_end(t_us), spec.last_end(t_us), F.lit(spec.slide).cast("long"))
        out = df.withColumn("window_end", F.explode(ends))
    if spec.origin is not None:
        out = out.where(F.coalesce(F.col("window_end") > F.lit(spec.origin), F.lit(True)))
    return out
