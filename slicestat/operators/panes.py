"""Statistics of overlapping windows, put together from panes.

Time is cut into panes, the largest stretches that no window bound divides. Records are reduced to
one row per group, metric and pane; only these rows are copied to the windows they lie in. So the
cost of a large size-to-slide ratio doesn't grow with the number of records.

Squared deviations are summed around a value of the same metric near in time and the sums of a
window's older and newer part are then merged, so large values with a small spread, or counters
that only grow, lose no precision.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicestat.operators.windows import WindowSpec, assign_windows

#: Windows of a group are put together in spans of time, each in one task: this many times their size.
SPAN = 64


def pane_spec(spec: WindowSpec) -> WindowSpec:
    """The panes of overlapping windows, as windows of their own."""
    size = gcd(spec.size, spec.slide)
    # On the same grid, but begun early enough to hold all records.
    return WindowSpec(size, origin=spec.phase % size - size)


def _spread(name: str) -> Column:
    """Squared deviations from the mean of a part of a window, from sums around its pivot."""
    count, shift, square = (F.col(f"{name}_{c}") for c in ("count", "shift", "square"))
    return F.greatest(square - F.when(count > 0, shift * shift / count).otherwise(0.0), F.lit(0.0))


def combine_panes(panes: DataFrame, spec: WindowSpec, key: list[str]) -> DataFrame:
    """Per-metric statistics of every window of ``spec`` from those of its panes.

    ``panes`` and the result have the columns of ``stats.metric_stats``; ``window_end`` is the
    pane's end in one and the window's in the other. The result also has ``span``: all windows of a
    group and span are in one partition, so grouping by both moves no rows.
    """
    # Counted from the grid's start. Windows are at most as long as a block, so they touch two at most.
    number = lambda end, length: F.floor((end - spec.phase - 1) / length)
    start = F.col("window_end") - pane_spec(spec).size
    first, last = number(start + 1, spec.size * SPAN), number(start + spec.size, spec.size * SPAN)
    near = Window.partitionBy(*key, "span", "metric", "block")
    placed = (
        panes.select("*", F.explode(F.sequence(first, last)).alias("span"), number(F.col("window_end"), spec.size).alias("block"))
        .repartition(*key, "span").withColumn("pivot", F.min("min").over(near))
        .withColumn("start", F.timestamp_seconds(start)).drop("window_end"))
    copies = assign_windows(placed, spec, "start").where(F.col("span") == number(F.col("window_end"), spec.size * SPAN))
    newer = F.col("block") == number(F.col("window_end"), spec.size)
    from_pivot = F.col("mean") - F.col("pivot")
    squares = F.coalesce(F.col("std") * F.col("std") * (F.col("count") - 1), F.lit(0.0))
    sums = []
    for name, part in (("old", ~newer), ("new", newer)):
        of = lambda value: F.when(part, value)
        sums += [
            F.coalesce(F.sum(of(F.col("count"))), F.lit(0)).alias(f"{name}_count"),
            F.coalesce(F.sum(of(F.col("count") * from_pivot)), F.lit(0.0)).alias(f"{name}_shift"),
            F.coalesce(F.sum(of(squares + F.col("count") * from_pivot * from_pivot)), F.lit(0.0)).alias(f"{name}_square"),
            F.max(of(F.col("pivot"))).alias(f"{name}_pivot")]
    merged = copies.groupBy(*key, "span", "window_end", "metric").agg(
        F.sum("rows").alias("rows"), F.min("min").alias("min"), F.max("max").alias("max"), F.max("last_seen").alias("last_seen"), *sums)
    count = F.col("old_count") + F.col("new_count")
    means = [F.col(f"{n}_pivot") + F.col(f"{n}_shift") / F.when(F.col(f"{n}_count") > 0, F.col(f"{n}_count")) for n in ("old", "new")]
    apart = F.coalesce(means[1] - means[0], F.lit(0.0))
    between = apart * apart * F.col("old_count") * F.col("new_count") / F.when(count > 0, count)
    mean = F.coalesce(means[0] + apart * F.col("new_count") / F.when(count > 0, count), *means[::-1])
    return merged.select(
        *key, "span", "window_end", "metric", "rows", count.alias("count"), mean.alias("mean"), "min", "max",
        F.when(count > 1, F.sqrt((_spread("old") + _spread("new") + between) / (count - 1))).alias("std"), "last_seen")
