"""The latest earlier report of another kind beside each record: an as-of join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Reports of a key are matched in stretches of this many seconds, each in one task.
STRETCH = 21_600


def latest_before(records: DataFrame, reports: DataFrame, key: list[str], order: list[str], value: Column, stretch: int = STRETCH) -> DataFrame:
    """``records`` with ``latest``: ``value`` of the report of the same key with the greatest event_time at or before theirs.

    Of several reports at that time, the last by ``order`` counts; null if there is none. Both sides are sorted
    together instead of joined, so a record never meets more than one report. A busy key is split by time, and
    each stretch starts from the last report of those before it.
    """
    of_time = F.floor(F.unix_seconds("event_time") / stretch)
    rows = records.select(*key, of_time.alias("stretch"), "event_time", F.struct(*records.columns).alias("record"))
    found = reports.select(*key, of_time.alias("stretch"), "event_time", F.struct(*order).alias("order"), value.alias("latest"))
    by_report = F.struct("event_time", "order")
    last = found.groupBy(*key, "stretch").agg(F.max_by("latest", by_report).alias("latest"))
    # A row for every stretch with records, so that it finds the last report of earlier stretches.
    starts = last.unionByName(rows.select(*key, "stretch").distinct(), allowMissingColumns=True).groupBy(*key, "stretch").agg(
        F.max("latest").alias("latest"))
    earlier = Window.partitionBy(*key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*key, "stretch", F.last("latest", ignorenulls=True).over(earlier).alias("latest"))
    both = (
        rows.unionByName(found, allowMissingColumns=True)
        .unionByName(starts.where("latest is not null"), allowMissingColumns=True))
    # Starts have no time and come first; reports come before records of the same time.
    so_far = Window.partitionBy(*key, "stretch").orderBy(
        F.col("event_time").asc_nulls_first(), F.col("record").isNotNull(), F.col("order").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select("record", F.last("latest", ignorenulls=True).over(so_far).alias("latest")).where("record is not null").select("record.*", "latest")
