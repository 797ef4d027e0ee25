"""What lateness costs: records lost at each setting, and the repair of windows that lost some."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY, window_table
from slicestat.operators.windows import MICROS, WindowSpec, assign_windows
from slicestat.plans.tables import stored

_MINUTES_A_DAY, _SECONDS_AN_HOUR = 1440, 3600


def _over_earlier(rows: DataFrame, order: str, block: int, value: str, agg: Callable, descending: bool = False) -> DataFrame:
    """Add ``earlier`` and ``earlier_blocks``: ``agg`` of ``value`` over the rows before each in ``order``.

    The first covers the row's own block of ``block`` steps, the second all blocks before it, so
    that one task orders a row per block, never all rows.
    """
    sort = F.desc if descending else F.asc
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("block", F.floor(F.col(order) / block))
    blocks = rows.groupBy("block").agg(agg(value).alias("total"))
    blocks = blocks.select("block", agg("total").over(before(Window.orderBy(sort("block")))).alias("earlier_blocks"))
    own = agg(value).over(before(Window.partitionBy("block").orderBy(sort(order))))
    return rows.withColumn("earlier", own).join(blocks, "block").drop("block")


def lateness_curve(records: DataFrame, spec: WindowSpec) -> DataFrame:
    """Records lost as late at each allowed lateness, for tumbling windows.

    ``records`` carry ``kafka_ts``; they arrive in micro-batches of one minute of it. A record is
    lost when its window ended ``lateness`` seconds or more before the latest event time of all
    earlier micro-batches. Columns: lateness, lost, records. One row for lateness 0 and one for
    each lateness that loses fewer records than a second less; the last loses none.
    """
    minute = F.floor(F.unix_seconds("kafka_ts") / 60).alias("minute")
    arrivals = stored(
        assign_windows(records.select("event_time", minute), spec).groupBy("minute", "window_end").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("event_time")).alias("latest")))
    minutes = arrivals.groupBy("minute").agg(F.max("latest").alias("latest"))
    seen = _over_earlier(minutes, "minute", _MINUTES_A_DAY, "latest", F.max).select(
        "minute", F.greatest("earlier", "earlier_blocks").alias("seen"))
    # Lost at every lateness up to the margin.
    margin: Column = F.floor((F.col("seen") - F.col("window_end") * MICROS) / MICROS)
    late = arrivals.join(seen, "minute").select(margin.alias("margin"), "n").where("margin >= 0")
    total = arrivals.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("records"))
    none = total.select(F.lit(-1).cast("long").alias("margin"), F.lit(0).cast("long").alias("n"))
    steps = late.unionByName(none).groupBy("margin").agg(F.sum("n").alias("n"))
    lost = F.coalesce("earlier", F.lit(0)) + F.coalesce("earlier_blocks", F.lit(0))
    return _over_earlier(steps, "margin", _SECONDS_AN_HOUR, "n", F.sum, descending=True).select(
        (F.col("margin") + 1).alias("lateness"), lost.alias("lost"), total.scalar().alias("records"))


def corrected_windows(records: DataFrame, late: DataFrame, spec: WindowSpec) -> DataFrame:
    """Complete statistics of every window that lost records as late.

    ``late`` has the group key and window_end of each lost record. The window table gains ``lost``, their
    number, and ``published``: whether any record was left, so that the window had been published.
    Windows are aggregated before the join, so no record is moved for it.
    """
    lost = late.groupBy(*KEY, "window_end").agg(F.count("*").alias("lost"))
    return window_table(records, spec).join(lost, [*KEY, "window_end"]).withColumn("published", F.col("lost") < F.col("sample_count"))
