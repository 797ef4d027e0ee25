"""Mean values just before and just after given instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def before_and_after(instants: DataFrame, values: DataFrame, key: list[str], reach: int) -> DataFrame:
    """How many ``values`` lie within ``reach`` seconds of each distinct instant of a key, and their means.

    ``instants`` has the key and event_time, ``values`` also n and total: a number of values at that time and
    their sum. ``before_*`` covers [t - reach, t), ``after_*`` [t, t + reach); without values the count is 0 and
    the mean null.

    Time is cut into panes of ``reach`` seconds. Each interval is the end of one pane and the beginning of the
    next, so running sums inside panes are enough: instants never meet single values, and a busy key is
    spread over its panes.
    """
    width = reach * 1_000_000
    at = F.unix_micros("event_time")
    # The mark at t closes "before" and opens "after"; the others lie one pane away on either side.
    marks = instants.select(*key, "event_time").distinct().select(
        *key, "event_time", F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias("side")
    ).withColumn("at", at + F.col("side") * width)
    points = marks.unionByName(values.select(*key, at.alias("at"), "n", "total"), allowMissingColumns=True)
    points = points.withColumn("pane", F.floor(F.col("at") / width))
    pane = Window.partitionBy(*key, "pane")
    is_value = F.col("side").isNull()
    # Values at the very time of a mark come after it.
    earlier = pane.orderBy(F.asc("at"), is_value.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = pane.orderBy(F.desc("at"), is_value.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = points.select(
        *key, "event_time", "side",
        *[F.sum(c).over(w).alias(f"{c}_{name}") for name, w in (("earlier", earlier), ("later", later)) for c in ("n", "total")],
    ).where("side is not null")

    def over(part: str, opens: int, closes: int) -> list:
        value = lambda c: F.sum(F.when(F.col("side") == opens, F.col(f"{c}_later")).when(F.col("side") == closes, F.col(f"{c}_earlier")))
        count = F.coalesce(value("n"), F.lit(0))
        return [count.alias(f"{part}_count"), F.when(count > 0, value("total") / count).alias(f"{part}_mean")]

    return sums.groupBy(*key, "event_time").agg(*over("before", -1, 0), *over("after", 0, 1))
