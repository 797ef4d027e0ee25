"""Percentiles of slice metrics from mergeable summaries.

A summary (a KLL sketch) holds a bounded sample of the values of one metric in one minute. Summaries
merge, so hours, days and longer periods are made from those of their minutes, without raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY
from slicestat.operators.windows import WindowSpec, assign_windows, window_start

#: Size of a summary. Ranks are then off by less than 0.2 %, so even the largest of many rows stay within 1 %.
SKETCH_SIZE = 1600
SHARES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def metric_summaries(records: DataFrame, size: int = 60) -> DataFrame:
    """One summary per group, metric and window of ``size`` seconds: key, metric, window_end, summary."""
    windowed = assign_windows(records.select(*KEY, "event_time", "metrics"), WindowSpec(size))
    values = windowed.select(*KEY, "window_end", F.explode("metrics").alias("metric", "value"))
    return values.groupBy(*KEY, "metric", "window_end").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("summary"))


def merged_summaries(summaries: DataFrame, size: int) -> DataFrame:
    """Summaries of longer windows, whose ``size`` is a multiple of the shorter ones'."""
    end = F.ceil(F.col("window_end") / size) * size
    return summaries.groupBy(*KEY, "metric", end.alias("window_end")).agg(
        F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))


def percentiles(summaries: DataFrame, size: int) -> DataFrame:
    """Count and percentiles of every summary of windows of ``size`` seconds."""
    spec = WindowSpec(size)
    return summaries.select(
        *KEY, window_start(spec, F.col("window_end")).alias("window_start"), "window_end",
        F.lit(size).cast("long").alias("window_duration_seconds"), "metric", F.kll_sketch_get_n_double("summary").alias("count"),
        *[F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in SHARES.items()])
