"""Batch windows of all deployment settings in one plan, with settings and policies as data.

Settings with the same window size, slide and start time share one aggregation. Its windows are
then joined to the settings, filled where a setting asks for it, and taken through the policy
of the setting's component. The plan is the same for one setting and for thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicestat.operators import gaps, policy
from slicestat.operators.stats import BOUNDS, KEY, window_table
from slicestat.operators.windows import WindowColumns, assign_windows
from slicestat.plans.settings import validate_settings
from slicestat.plans.tables import stored

GRID = ["size", "slide", "start_time"]
INVALID_POLICY = "invalid_policy"


def checked_settings(settings: DataFrame, rules: DataFrame) -> DataFrame:
    """Validated settings with ``source``, the component whose policy binds them, or null.

    A setting whose policy has an invalid rule gets the reason ``invalid_policy``.
    """
    checked = validate_settings(settings, keep=("component_id",))
    bad = policy.invalid_sources(rules).select(F.col("source_id").alias("source"), F.lit(INVALID_POLICY).alias("refused"))
    source = F.when(F.col("policy"), F.col("component_id"))
    joined = checked.withColumn("source", source).join(bad, "source", "left")
    return joined.withColumn("reason", F.coalesce("reason", "refused")).drop("refused", "component_id")


def grid_windows(records: DataFrame, grids: DataFrame) -> DataFrame:
    """Window table of every distinct ``grid`` (a struct of size, slide and start time)."""
    listed = grids.agg(F.collect_set("grid")).scalar()
    rows = records.select(*KEY, "event_time", "metrics", F.explode(listed).alias("grid"))
    begun = F.col("event_time") >= F.timestamp_seconds("grid.start_time")
    spec = WindowColumns(*[F.col(f"grid.{c}") for c in GRID])
    assigned = assign_windows(rows.where(F.coalesce(begun, F.lit(True))), spec)
    return window_table(assigned, spec, key=[*KEY, "grid"], assigned=True)


def deployment_windows(records: DataFrame, settings: DataFrame, rules: DataFrame) -> DataFrame:
    """Window table of every setting without a reason, from ``checked_settings``, with its setting_id.

    Settings rows that repeat an id each give their own windows.
    """
    valid = settings.where(F.col("reason").isNull()).withColumn("grid", F.struct(*GRID))
    windows = stored(grid_windows(records, valid))
    ends = windows.groupBy("grid").agg(F.max("window_end").alias("as_of"))
    repeat = F.row_number().over(Window.partitionBy("setting_id").orderBy("grid", "strategy", "ttl", "source"))
    setting = F.struct("setting_id", "repeat", *GRID, "strategy", "ttl", "source", "as_of")
    named = valid.withColumn("repeat", repeat).join(F.broadcast(ends), "grid").select("grid", setting.alias("setting"))
    key = [*KEY, "setting"]
    # There are few grids, so a shuffle by grid would put most windows into a few tasks.
    own = windows.join(F.broadcast(named), "grid").select(*key, *BOUNDS, "sample_count", "last_seen", "metrics")
    spec = WindowColumns(*[F.col(f"setting.{c}") for c in GRID])
    empty = gaps.gap_windows(
        own.where("setting.strategy = 'ZERO_FILL'"), spec, F.col("setting.as_of"), ttl=F.col("setting.ttl"), key=key)
    filled = own.unionByName(gaps.filled_rows(empty, key)).select("setting.setting_id", "setting.source", "*")
    return policy.apply_by_source(filled.drop("setting", "last_seen"), rules, "source").drop("source")
