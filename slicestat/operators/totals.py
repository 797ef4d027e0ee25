"""Reports that compare or add up slices: totals for every combination of tags, and the busiest slices."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicestat.operators.sessions import SLICE
from slicestat.operators.stats import KEY, merge_stats, metric_stats, nest_stats
from slicestat.operators.windows import WindowSpec, assign_windows, window_start

#: Parts into which the groups behind one total are dealt before they are added up.
PARTS = 64


def slice_totals(records: DataFrame, spec: WindowSpec) -> DataFrame:
    """Window table of every subset of the slice tags; a tag outside the subset is null and stands for all values.

    Records are read once and reduced to one row per group, window and metric. These rows are then
    added up, first in parts, so that a total over millions of groups isn't the work of one task.
    """
    groups = metric_stats(records, spec)
    subsets = [set(s) for n in range(len(KEY) + 1) for s in combinations(KEY, n)]
    levels = F.array(*[F.struct(F.lit(i).alias("level"), *[(F.col(k) if k in s else F.lit(None).cast("string")).alias(k) for k in KEY])
                       for i, s in enumerate(subsets)])
    part = F.pmod(F.xxhash64(*KEY), F.lit(PARTS)).alias("part")
    copies = groups.select(F.inline(levels), part, *[c for c in groups.columns if c not in KEY])
    key = ["level", *KEY]
    in_parts = merge_stats(copies, [*key, "part", "window_end"]).drop("part")
    return nest_stats(merge_stats(in_parts, [*key, "window_end"]), spec, key).drop("level")


def busiest_slices(records: DataFrame, spec: WindowSpec, most: int) -> DataFrame:
    """The slices with most records in each window, with their share of all; ties go by the tags."""
    counts = assign_windows(records.select(*SLICE, "event_time"), spec).groupBy("window_end", *SLICE).agg(F.count("*").alias("samples"))
    totals = counts.groupBy("window_end").agg(F.sum("samples").alias("total"))
    rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("samples"), *SLICE))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= most)
    return top.join(totals, "window_end").select(
        window_start(spec, F.col("window_end")).alias("window_start"), "window_end", "rank", *SLICE, "samples",
        (F.col("samples") / F.col("total")).alias("share"))
