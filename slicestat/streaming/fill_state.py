"""Zero-fill across micro-batches of the streaming service.

Spark emits nothing for a window without records, so gaps are filled after the
aggregation, in each micro-batch, from a small state table with one row per
live group: its latest non-empty window (end, last_seen, metric names), the
last window end already filled (``filled_until``) and the fill horizon
``as_of`` (the largest non-empty window end emitted so far).

A micro-batch's closed windows and the previous state are ordered per group;
every gap after a window, up to the next window, ``as_of`` and the TTL limit
(``e < last_seen + ttl + size``), and beyond ``filled_until``, is filled. A
group whose TTL limit lies behind its horizon is dropped from the state (a new
record revives it as a new group). Closed windows only arrive in watermark
order, so no later micro-batch can add a non-empty window before a filled one.

The state is stored as ``state_dir/batch_id=<n>``; a micro-batch reads the
newest version before its own id, so a retried batch recomputes the same fills.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicestat.operators.gaps import filled_rows, gap_windows
from slicestat.operators.stats import BOUNDS, KEY, METRICS_TYPE, STATS_TYPE
from slicestat.operators.windows import WindowSpec
from slicestat.streaming.versions import read_before

STATE_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEY]
    + [
        T.StructField("window_end", T.LongType()),
        T.StructField("last_seen", T.LongType()),
        T.StructField("metric_names", T.ArrayType(T.StringType())),
        T.StructField("filled_until", T.LongType()),
        T.StructField("as_of", T.LongType()),
    ]
)


def fill_batch(
    spark: SparkSession, windows: DataFrame, batch_id: int, state_dir: str, spec: WindowSpec, ttl: int | None,
    until: int | None = None,
) -> DataFrame:
    """This micro-batch's closed windows plus the gap rows they and the state imply.

    Writes the next state version as a side effect. ``windows`` has the window
    table columns (with ``last_seen``); the caller keeps it cached, since it is
    read for the horizon, the gaps and the output. With ``until`` gaps are filled up to that time
    instead of the largest window end.
    """
    state = read_before(spark, state_dir, batch_id, STATE_SCHEMA)
    prev_as_of = state.agg(F.max("as_of")).scalar()
    as_of = F.greatest(windows.agg(F.max("window_end")).scalar(), prev_as_of) if until is None else F.lit(until).cast("long")
    null_stats = F.lit(None).cast(STATS_TYPE)
    carried = state.select(
        *KEY,
        "window_end",
        "last_seen",
        F.map_from_arrays("metric_names", F.transform("metric_names", lambda _n: null_stats))
        .cast(METRICS_TYPE)
        .alias("metrics"),
        "filled_until",
    )
    fresh = windows.select(*KEY, "window_end", "last_seen", "metrics", F.lit(None).cast("long").alias("filled_until"))
    both = carried.unionByName(fresh)
    gaps = gap_windows(both, spec, as_of, ttl=ttl, after="filled_until")
    fills = filled_rows(gaps)

    latest = Window.partitionBy(*KEY).orderBy(F.col("window_end").desc())
    last = (
        both.withColumn("rank", F.row_number().over(latest))
        .where(F.col("rank") == 1)
        .select(*KEY, "window_end", "last_seen", F.array_sort(F.map_keys("metrics")).alias("metric_names"),
                "filled_until")
    )
    reached = gaps.groupBy(*KEY, "source_window_end").agg(F.max("window_end").alias("reached"))
    next_state = last.join(
        reached.withColumnRenamed("source_window_end", "window_end"), KEY + ["window_end"], "left"
    ).select(
        *KEY,
        "window_end",
        "last_seen",
        "metric_names",
        F.greatest("window_end", "filled_until", "reached").alias("filled_until"),
        as_of.alias("as_of"),
    )
    if ttl is not None:
        # Drop groups that can never be filled again: the next grid end is past the TTL limit.
        next_fill = F.col("filled_until") + F.lit(spec.slide)
        next_state = next_state.where(next_fill < F.col("last_seen") + F.lit(ttl + spec.size))
    next_state.write.mode("overwrite").parquet(os.path.join(state_dir, f"batch_id={batch_id}"))
    out = windows.drop("last_seen").select(*KEY, *BOUNDS, "sample_count", "metrics").unionByName(
        fills.select(*KEY, *BOUNDS, "sample_count", "metrics")
    )
    # Fills are many rows in few bytes and come in other parts than the windows; even parts give even files.
    return out.hint("rebalance")
