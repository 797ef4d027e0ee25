"""Load landed messages day by day into tables of records, rejects and minute windows.

Everything lies in one folder, and each load owns what it wrote there:

- ``records/load_date=<day>/event_date=<day>``: valid records, by the day of their event time
- ``rejected/load_date=<day>``: rejected messages and records with their reasons
- ``parts/load_date=<day>/event_date=<day>``: window statistics of this load's records alone
- ``windows/event_date=<day>``: finished windows, put together from the parts of all loads
- ``log/load_date=<day>``: one row about the load

A repeated load replaces its own folders and puts the windows together again, so it changes nothing.
Late records touch earlier days, whose windows are then rebuilt from parts, never from records.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY, merge_stats, metric_stats, nest_stats
from slicestat.operators.windows import WindowSpec
from slicestat.sources.records import rejected_records, valid_records

LOG_SCHEMA = (
    "load_date date, messages bigint, copies bigint, records bigint, rejected bigint, earlier_days bigint, windows bigint")
_TEXT_KEY = ", ".join(f"{k} string" for k in KEY)
PART_SCHEMA = (
    f"{_TEXT_KEY}, window_end bigint, metric string, rows bigint, count bigint, mean double, min double, max double, "
    "std double, last_seen bigint, load_date date, event_date date")
WINDOW_SCHEMA = (
    f"{_TEXT_KEY}, window_start bigint, window_end bigint, window_duration_seconds bigint, sample_count bigint, "
    "last_seen bigint, metrics map<string, struct<mean: double, min: double, max: double, std: double, count: bigint>>, "
    "event_date date")


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A table of the load; empty before anything was written to it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each loaded day."""
    columns = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
    return _read(spark, os.path.join(folder, "log"), LOG_SCHEMA).select(columns)


def read_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The window table over all loaded messages."""
    return _read(spark, os.path.join(folder, "windows"), WINDOW_SCHEMA).drop("event_date")


def landed_days(messages: DataFrame) -> list[dt.date]:
    """UTC days of broker time with messages, oldest first."""
    return [r.day for r in messages.select(F.to_date("kafka_ts").alias("day")).distinct().orderBy("day").collect()]


def load_day(messages: DataFrame, day: dt.date, folder: str, spec: WindowSpec = WindowSpec(60)) -> None:
    """Load the messages that arrived on one UTC day, or load them again.

    Rows with the same ``msg_id`` are copies of one message and have the same broker time. Windows are
    tumbling, and a day holds a whole number of them.
    """
    spark = messages.sparkSession
    own = lambda table: os.path.join(folder, table, f"load_date={day}")
    landed = messages.where((F.col("kafka_ts") >= F.lit(day)) & (F.col("kafka_ts") < F.lit(day + dt.timedelta(days=1))))
    loaded = landed.dropDuplicates(["msg_id"]).persist()
    try:
        records = valid_records(loaded).withColumn("event_date", F.to_date("event_time"))
        records.write.mode("overwrite").partitionBy("event_date").parquet(own("records"))
        rejected_records(loaded).write.mode("overwrite").parquet(own("rejected"))
        rows, n = landed.count(), loaded.count()
    finally:
        loaded.unpersist()

    parts = lambda: _read(spark, os.path.join(folder, "parts"), PART_SCHEMA)
    own_parts = lambda: parts().where(F.col("load_date") == F.lit(day))
    dates = lambda: {r.event_date for r in own_parts().select("event_date").distinct().collect()}
    written = spark.read.schema(records.schema).parquet(own("records"))
    touched = dates()
    start = F.timestamp_seconds(F.col("window_end") - spec.size)
    metric_stats(written, spec).withColumn("event_date", F.to_date(start)).write.mode("overwrite").partitionBy(
        "event_date").parquet(own("parts"))
    touched |= dates()
    _rebuild_windows(parts(), sorted(touched), os.path.join(folder, "windows"), spec)

    marker = own_parts().where("metric is null")
    counted = marker.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("records"),
        F.coalesce(F.sum(F.when(F.col("event_date") < F.lit(day), F.col("rows"))), F.lit(0)).alias("earlier_days"),
        F.count("*").alias("windows")).first()
    refused = spark.read.schema("reason string").parquet(own("rejected")).count()
    log = [(n, rows - n, counted.records, refused, counted.earlier_days, counted.windows)]
    spark.createDataFrame(log, LOG_SCHEMA.removeprefix("load_date date, ")).coalesce(1).write.mode("overwrite").parquet(own("log"))


def _rebuild_windows(parts: DataFrame, days: list[dt.date], folder: str, spec: WindowSpec) -> None:
    """Put the windows of some days together again, each day in a folder of its own."""
    if not days:
        return
    spark = parts.sparkSession
    merged = merge_stats(parts.where(F.col("event_date").isin(days)), [*KEY, "window_end"])
    windows = nest_stats(merged, spec).withColumn("event_date", F.to_date(F.timestamp_seconds("window_start")))
    windows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(folder)
    # A day that lost its last record in a repeated load has no rows above, so it is emptied here.
    left = {r.event_date for r in parts.select("event_date").distinct().collect()}
    for day in set(days) - left:
        windows.drop("event_date").limit(0).write.mode("overwrite").parquet(os.path.join(folder, f"event_date={day}"))
