"""Periods of activity: when slices reported, parted by long silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = ["snssai_sst", "snssai_sd", "dnn"]
SESSION_SCHEMA = ", ".join(f"{k} string" for k in SLICE) + (
    ", session_start timestamp, session_end timestamp, samples bigint, events array<string>")


def as_sessions(records: DataFrame, gap: int, key: list[str] = SLICE) -> DataFrame:
    """Reduce records to short sessions, each inside one stretch of ``gap`` seconds.

    Records less than ``gap`` apart belong together, so no stretch needs more than one row, however busy the slice.
    """
    stretch = F.floor(F.unix_micros("event_time") / (gap * 1_000_000))
    return records.groupBy(*key, stretch.alias("stretch")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count("*").alias("samples"), F.collect_set("event").alias("events")).drop("stretch")


def join_sessions(sessions: DataFrame, gap: int, key: list[str] = SLICE) -> DataFrame:
    """Join sessions of a slice that overlap or lie at most ``gap`` seconds apart, in any order of arrival."""
    by_time = Window.partitionBy(*key).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.unix_micros("session_start") - F.unix_micros(reached) > gap * 1_000_000
    number = F.sum(F.when(silent, 1).otherwise(0)).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return sessions.withColumn("number", number).groupBy(*key, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("samples").alias("samples"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("events")))).alias("events"),
    ).drop("number")
