"""Per-slice window statistics.

The central shape is the *window table*: one row per group and non-empty window
with ``sample_count`` and a ``metrics`` map from metric name to
struct<mean, min, max, std, count>. Flat views (one row per metric), the
published record shape, digests and JSON messages all derive from it.

Statistics follow the service's definition: sample standard deviation
(n - 1 divisor) that is 0.0 for a single value; ``sample_count`` counts records
whether or not they carry a numeric metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicestat.operators.panes import combine_panes, pane_spec
from slicestat.operators.windows import WindowSpec, assign_windows, window_start

KEY = ["snssai_sst", "snssai_sd", "dnn", "event"]
BOUNDS = ["window_start", "window_end", "window_duration_seconds"]
STAT_FIELDS = ["mean", "min", "max", "std", "count"]
STATS_TYPE = T.StructType(
    [
        T.StructField("mean", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)
METRICS_TYPE = T.MapType(T.StringType(), STATS_TYPE)
LONG_COLUMNS = KEY + BOUNDS + ["sample_count", "metric"] + STAT_FIELDS


def metric_stats(records: DataFrame, spec: WindowSpec, key: list[str] = KEY, assigned: bool = False) -> DataFrame:
    """One row per group, window and metric name, plus one marker row per window.

    The marker row (metric null) counts the window's records in ``rows`` and
    carries ``last_seen``, the latest event time in whole seconds. Aggregation is
    partial before the shuffle, so a hot group costs one row per map task.
    With ``assigned`` the records already carry their ``window_end`` (one row per
    record and window).
    """
    marker = F.array(
        F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("double").alias("value"))
    )
    entries = F.concat(marker, F.map_entries("metrics"))
    if assigned:
        windowed = records.select(*key, "window_end", "event_time", "metrics")
    else:
        windowed = assign_windows(records.select(*key, "event_time", "metrics"), spec)
    exploded = windowed.select(*key, "window_end", F.unix_seconds("event_time").alias("t"), F.inline(entries))
    is_marker = F.col("key").isNull()
    return exploded.groupBy(*key, "window_end", F.col("key").alias("metric")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"),
        F.max(F.when(is_marker, F.col("t"))).alias("last_seen"),
    )


def merge_stats(parts: DataFrame, key: list[str]) -> DataFrame:
    """Rows like those of ``metric_stats``, computed over parts of the data, as one row per ``key`` and metric.

    Each part's mean is compared with the common one, so large values with a small spread keep their precision.
    """
    same = Window.partitionBy(*key, "metric")
    values = F.when(F.col("count") > 0, F.col("count"))
    mean = F.sum(F.col("mean") * values).over(same) / F.sum(values).over(same)
    apart = F.col("mean") - F.col("common")
    squares = F.coalesce(F.col("std") * F.col("std") * (F.col("count") - 1), F.lit(0.0)) + apart * apart * F.col("count")
    count = F.sum("count")
    return parts.withColumn("common", mean).groupBy(*key, "metric").agg(
        F.sum("rows").alias("rows"),
        count.alias("count"),
        F.max("common").alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.when(count > 1, F.sqrt(F.sum(squares) / (count - 1))).alias("std"),
        F.max("last_seen").alias("last_seen"),
    )


def stats_struct(mean: Column, mn: Column, mx: Column, std: Column, count: Column) -> Column:
    return F.struct(
        mean.alias("mean"), mn.alias("min"), mx.alias("max"), std.alias("std"), count.cast("long").alias("count")
    )


def window_table(records: DataFrame, spec: WindowSpec, key: list[str] = KEY, assigned: bool = False) -> DataFrame:
    """Non-empty windows with nested statistics.

    Columns: key, window_start, window_end, window_duration_seconds,
    sample_count, last_seen, metrics map<string, struct<mean,min,max,std,count>>.
    Overlapping windows are put together from panes, so that records aren't copied.
    """
    if not assigned and not spec.tumbling:
        windows = combine_panes(metric_stats(records, pane_spec(spec), key), spec, key)
        return nest_stats(windows, spec, [*key, "span"]).drop("span")
    return nest_stats(metric_stats(records, spec, key, assigned), spec, key)


def nest_stats(stats: DataFrame, spec: WindowSpec, key: list[str] = KEY) -> DataFrame:
    """Per-metric rows of ``metric_stats`` (marker rows included) -> window table."""
    std = F.when(F.col("count") == 1, F.lit(0.0)).otherwise(F.col("std"))
    entry = F.when(
        F.col("metric").isNotNull(),
        F.struct(F.col("metric"), stats_struct(F.col("mean"), F.col("min"), F.col("max"), std, F.col("count"))),
    )
    nested = stats.groupBy(*key, "window_end").agg(
        F.max(F.when(F.col("metric").isNull(), F.col("rows"))).alias("sample_count"),
        F.max("last_seen").alias("last_seen"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("metrics"),
    )
    return nested.select(
        *key,
        window_start(spec, F.col("window_end")).alias("window_start"),
        F.col("window_end"),
        F.lit(spec.size).cast("long").alias("window_duration_seconds"),
        F.col("sample_count").cast("long").alias("sample_count"),
        "last_seen",
        F.col("metrics").cast(METRICS_TYPE).alias("metrics"),
    )


def flatten(windows: DataFrame, key: list[str] = KEY, extra: tuple[str, ...] = ()) -> DataFrame:
    """Window table -> one row per metric; a window without metrics gives one row with nulls."""
    return windows.select(
        *key, *BOUNDS, "sample_count", *extra, F.explode_outer("metrics").alias("metric", "s")
    ).select(*key, *BOUNDS, "sample_count", "metric", *[F.col("s")[f].alias(f) for f in STAT_FIELDS], *extra)


def window_stats(records: DataFrame, spec: WindowSpec) -> DataFrame:
    """Flat per-metric statistics of every non-empty window (the standard output)."""
    return flatten(window_table(records, spec))


def population_std(records: DataFrame, spec: WindowSpec) -> DataFrame:
    """Population standard deviation (divisor n) per group, window and metric."""
    exploded = assign_windows(records.select(*KEY, "event_time", "metrics"), spec).select(
        *KEY, "window_end", F.explode("metrics").alias("metric", "value")
    )
    return exploded.groupBy(*KEY, "window_end", "metric").agg(
        F.count("value").alias("count"), F.stddev_pop("value").alias("std_pop")
    ).select(
        *KEY,
        window_start(spec, F.col("window_end")).alias("window_start"),
        "window_end",
        "metric",
        "count",
        "std_pop",
    )


def tags_map(key: list[str] = KEY) -> Column:
    """The four slice tags as a map, leaving out tags a policy dropped (null)."""
    pairs = []
    for k in key:
        pairs += [F.lit(k), F.col(k)]
    return F.map_filter(F.create_map(*pairs), lambda _k, v: v.isNotNull())


def window_records(windows: DataFrame) -> DataFrame:
    """The published shape: tags map, bounds, duration, sample count, metrics map."""
    return windows.select(tags_map().alias("tags"), *BOUNDS, "sample_count", "metrics")


def window_digest(windows: DataFrame) -> DataFrame:
    """Operator summary: 'sst/dnn/event' label, snssai_sd, bounds, sample count, metric names."""
    return windows.select(
        F.concat_ws("/", "snssai_sst", "dnn", "event").alias("label"),
        "snssai_sd",
        "window_start",
        "window_end",
        "sample_count",
        F.array_sort(F.map_keys("metrics")).alias("metric_names"),
    )


def encode_json(windows: DataFrame) -> Column:
    """One JSON object per window, null statistics written as JSON null."""
    body = F.struct(
        tags_map().alias("tags"),
        "window_start",
        "window_end",
        "window_duration_seconds",
        "sample_count",
        "metrics",
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_windows(windows: DataFrame) -> DataFrame:
    """Window table -> key columns, bounds and the JSON message ``value``."""
    return windows.select(*KEY, "window_start", "window_end", encode_json(windows).alias("value"))


def metric_column(windows_long: DataFrame, stat: str) -> DataFrame:
    """One statistic per group, window and metric, leaving out windows without metrics."""
    return windows_long.where(F.col("metric").isNotNull()).select(
        *KEY, "window_start", "window_end", "metric", stat
    )


def closed_windows(records: DataFrame, spec: WindowSpec, as_of: int) -> DataFrame:
    """Window table of the windows complete at ``as_of`` (window_end <= as_of).

    Records at or after ``as_of`` can only reach later windows, so they are
    filtered before windows are assigned, where the scan can skip them.
    """
    early = records.where(F.col("event_time") < F.timestamp_seconds(F.lit(as_of)))
    return window_table(early, spec).where(F.col("window_end") <= F.lit(as_of))
