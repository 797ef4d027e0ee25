"""Empty windows: zero-fill, metric-name carry-over, group TTL and user strategies.

A group is known from its first non-empty window. Every later window of the
grid, up to ``as_of``, that holds none of its records is a *gap*. Zero-fill emits
a row for each gap with ``sample_count`` 0 and, for every metric name of the
group's latest earlier non-empty window, count 0 and null mean, min, max, std.
With a TTL, a gap ending at ``e`` is filled only while ``e < last_seen + ttl + size``
(``last_seen``: the group's latest event time before the gap, whole seconds);
a later record revives the group.

Gaps are generated from each non-empty window up to the next one (``lead``), so no
calendar of all windows is joined in. Long gaps are expanded in chunks of at
most ``CHUNK`` windows per array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicestat.operators.stats import BOUNDS, KEY, METRICS_TYPE, flatten, stats_struct
from slicestat.operators.windows import WindowSpec, window_start
from slicestat.plans.tables import stored

# Most gap windows expanded from one array; longer gaps are split into chunks.
CHUNK = 1024


def _chunk_starts(lo: Column, hi: Column, step: int) -> Column:
    """First grid end of each chunk of at most CHUNK ends in [lo, hi]; empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.lit(step * CHUNK).cast("long"))).otherwise(
        F.array().cast("array<long>")
    )


def _chunk(start: Column, hi: Column, step: int) -> Column:
    """Grid ends start, start + step, ... of one chunk, at most hi."""
    return F.sequence(start, F.least(start + F.lit(step * CHUNK - step), hi), F.lit(step).cast("long"))


def gap_windows(
    windows: DataFrame,
    spec: WindowSpec,
    as_of: Column,
    ttl: int | None = None,
    after: str | None = None,
    key: list[str] = KEY,
) -> DataFrame:
    """The gap windows that follow each non-empty window of a group.

    ``windows`` is a window table (see ``stats.window_table``). Returns one row
    per gap: key, window_start, window_end, window_duration_seconds,
    source_window_end (the non-empty window it inherits from), last_seen and
    metric_names (sorted). Gaps end at most at ``as_of``; with ``after`` (the
    name of a column of ``windows``) only gaps ending after its value are produced.
    """
    by_group = Window.partitionBy(*key).orderBy("window_end")
    step = spec.slide
    nxt = F.lead("window_end").over(by_group)
    base = windows.select(
        *key,
        "window_end",
        "last_seen",
        F.array_sort(F.map_keys("metrics")).alias("metric_names"),
        nxt.alias("next_end"),
        *([F.col(after)] if after is not None else []),
    )
    hi = F.least(F.coalesce(F.col("next_end") - F.lit(step), as_of), as_of)
    if ttl is not None:
        # last grid end e with e < last_seen + ttl + size
        limit = F.col("last_seen") + F.lit(ttl + spec.size) - F.lit(1)
        hi = F.least(hi, limit)
    lo = F.col("window_end") + F.lit(step)
    if after is not None:
        a = F.col(after)
        first_after = a - F.pmod(a - F.col("window_end"), F.lit(step)) + F.lit(step)
        lo = F.greatest(lo, F.coalesce(first_after, lo))
    chunks = base.select(
        *key, "window_end", "last_seen", "metric_names", hi.alias("hi"),
        F.explode(_chunk_starts(lo, hi, step)).alias("c"),
    )
    ends = chunks.select(
        *key,
        F.col("window_end").alias("source_window_end"),
        "last_seen",
        "metric_names",
        F.explode(_chunk(F.col("c"), F.col("hi"), step)).alias("window_end"),
    )
    return ends.select(
        *key,
        window_start(spec, F.col("window_end")).alias("window_start"),
        "window_end",
        F.lit(spec.size).cast("long").alias("window_duration_seconds"),
        "source_window_end",
        "last_seen",
        "metric_names",
    )


def filled_rows(gaps: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Gap windows as window-table rows: sample_count 0, carried names with count 0."""
    empty = stats_struct(
        F.lit(None).cast("double"),
        F.lit(None).cast("double"),
        F.lit(None).cast("double"),
        F.lit(None).cast("double"),
        F.lit(0),
    )
    metrics = F.map_from_arrays(
        F.col("metric_names"), F.transform(F.col("metric_names"), lambda _n: empty)
    ).cast(METRICS_TYPE)
    return gaps.select(
        *key,
        *BOUNDS,
        F.lit(0).cast("long").alias("sample_count"),
        F.col("last_seen"),
        metrics.alias("metrics"),
    )


def largest_end(windows: DataFrame) -> Column:
    """Scalar subquery: the largest window_end of a window table."""
    return windows.agg(F.max("window_end")).scalar()


def zero_fill(
    windows: DataFrame,
    spec: WindowSpec,
    as_of: Column | int | None = None,
    ttl: int | None = None,
    key: list[str] = KEY,
) -> DataFrame:
    """Window table plus a zero-filled row for every gap of every known group.

    ``as_of`` defaults to the largest window_end of any non-empty window.
    """
    bound = largest_end(windows) if as_of is None else (F.lit(as_of) if isinstance(as_of, int) else as_of)
    fills = filled_rows(gap_windows(windows, spec, bound, ttl=ttl, key=key), key)
    return windows.unionByName(fills)


def zero_fill_long(windows: DataFrame, spec: WindowSpec, ttl: int | None = None, as_of=None) -> DataFrame:
    """Flat per-metric rows of ``zero_fill``."""
    return flatten(zero_fill(windows, spec, as_of=as_of, ttl=ttl))


def custom_fill(
    windows: DataFrame,
    spec: WindowSpec,
    strategy: Callable[[DataFrame], DataFrame],
    as_of: Column | int | None = None,
    ttl: int | None = None,
) -> DataFrame:
    """Let user code decide what each gap emits.

    ``strategy`` receives the gap rows (tags map, window_start, window_end,
    window_duration_seconds, metric_names) and returns window-table rows
    (the columns of ``window_table`` minus ``last_seen``), or none to skip. Its
    output is unioned with the non-empty windows.
    """
    bound = largest_end(windows) if as_of is None else (F.lit(as_of) if isinstance(as_of, int) else as_of)
    gaps = gap_windows(windows, spec, bound, ttl=ttl)
    pairs = []
    for k in KEY:
        pairs += [F.lit(k), F.col(k)]
    context = gaps.select(
        F.create_map(*pairs).alias("tags"), *BOUNDS, "metric_names"
    )
    emitted = strategy(context)
    return windows.drop("last_seen").unionByName(emitted.select(*KEY, *BOUNDS, "sample_count", "metrics"))


def python_strategy(fn: Callable, schema: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """Wrap a pandas function as a gap strategy for ``custom_fill``.

    ``fn`` receives an iterator of pandas DataFrames of gap rows (tags as a
    dict, window_start, window_end, window_duration_seconds, metric_names) and
    yields pandas DataFrames of output rows with the window-table columns
    (key, bounds, sample_count, metrics as a dict of name to a dict of
    statistics). It runs in ``mapInPandas`` on the executors, batch by batch
    through Arrow, so arbitrary Python decides what each gap emits.
    """
    out_schema = schema or (
        "snssai_sst string, snssai_sd string, dnn string, event string, window_start bigint, window_end bigint, "
        "window_duration_seconds bigint, sample_count bigint, "
        "metrics map<string, struct<mean:double,min:double,max:double,std:double,count:bigint>>"
    )

    def strategy(context: DataFrame) -> DataFrame:
        return context.mapInPandas(fn, out_schema)

    return strategy


def gap_markers(context: DataFrame) -> DataFrame:
    """Example strategy: one row per gap with sample_count 0 and no metrics."""
    return context.select(
        *[F.col("tags")[k].alias(k) for k in KEY],
        *BOUNDS,
        F.lit(0).cast("long").alias("sample_count"),
        F.create_map().cast(METRICS_TYPE).alias("metrics"),
    )


def expired_groups(records: DataFrame, ttl: int, key: list[str] = KEY) -> DataFrame:
    """Each time a group is silent longer than ``ttl`` seconds, and when it came back.

    Event times are taken in whole seconds; ``as_of`` is the latest over all
    records. A silence longer than ``ttl`` cannot lie inside one ``ttl``-long
    time bucket, so it always runs from the last time of one non-empty bucket
    to the first time of the group's next non-empty bucket. Times are therefore
    reduced to (first, last) per group and bucket with a partial aggregate, and
    the ordered scan per group covers buckets, not records: a hot group costs
    one row per bucket.
    """
    t = F.unix_seconds("event_time")
    # Stored, since they are read twice and records may be costly to decode.
    buckets = stored(records.groupBy(*key, F.floor(t / F.lit(ttl)).alias("bucket")).agg(
        F.min(t).alias("first"), F.max(t).alias("last")
    ))
    as_of = buckets.agg(F.max("last")).scalar()
    nxt = F.lead("first").over(Window.partitionBy(*key).orderBy("bucket"))
    spans = buckets.select(*key, "last", nxt.alias("revived_at"))
    silent = F.when(F.col("revived_at").isNotNull(), F.col("revived_at") - F.col("last") > F.lit(ttl)).otherwise(
        as_of - F.col("last") > F.lit(ttl)
    )
    return spans.where(silent).select(
        *key,
        F.col("last").alias("last_seen"),
        (F.col("last") + F.lit(ttl)).alias("expires_at"),
        "revived_at",
    )


def perf_data_fill(context: DataFrame) -> DataFrame:
    """Example strategy: performance groups carry their metric names; other groups emit a bare gap row."""
    empty = stats_struct(
        F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(None).cast("double"),
        F.lit(None).cast("double"), F.lit(0),
    )
    carried = F.map_from_arrays(F.col("metric_names"), F.transform(F.col("metric_names"), lambda _n: empty))
    perf = F.col("tags")["event"] == F.lit("PERF_DATA")
    metrics = F.when(perf, carried).otherwise(F.create_map()).cast(METRICS_TYPE)
    return context.select(
        *[F.col("tags")[k].alias(k) for k in KEY],
        *BOUNDS,
        F.lit(0).cast("long").alias("sample_count"),
        metrics.alias("metrics"),
    )
