"""The windowing service driven by a clock instead of by its records.

A stream of clock ticks runs beside the messages, so that windows go on closing, and live slice
groups go on being filled, while no message arrives. The watermark is the clock minus the allowed
lateness. A record's clock is the minute of broker time in which its message arrived; its contribution
to a window is late if the window had closed by then.

Statistics of open windows wait in a table under the checkpoint folder (``open_windows``). A repeated
micro-batch starts from the same version and replaces its own output, so a restart neither loses nor
repeats a window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicestat.operators.stats import KEY, encode_windows, nest_stats
from slicestat.operators.windows import WindowSpec, assign_windows
from slicestat.sources.records import valid_records
from slicestat.streaming import fill_state
from slicestat.streaming.open_windows import close_windows
from slicestat.streaming.versions import read_before, write_version

CLOCK_STEP = 60
_TICK = "now timestamp"


def wall_clock(spark: SparkSession) -> DataFrame:
    """One tick a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("now"))


def landed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks that ``write_tick`` puts into ``folder``, for replays."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.readStream.schema(_TICK).parquet(folder)


def write_tick(spark: SparkSession, folder: str, now: int) -> None:
    """Move the clock of a replay to ``now`` (epoch seconds)."""
    spark.range(1).select(F.timestamp_seconds(F.lit(now)).alias("now")).write.mode("append").parquet(folder)


def start_clocked(
    messages: DataFrame, ticks: DataFrame, out_dir: str, checkpoint_dir: str, spec: WindowSpec, lateness: int,
    ttl: int | None, trigger: dict | None = None,
) -> StreamingQuery:
    """Publish closed and filled windows as JSON messages to ``out_dir/windows/batch_id=<n>``.

    ``messages`` has the raw schema and ``ticks`` a column ``now``; both are streams. A group is
    filled from its first window on until ``ttl`` ends.
    """
    state = lambda name: os.path.join(checkpoint_dir, name)

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = F.floor(F.unix_seconds("kafka_ts") / CLOCK_STEP) * CLOCK_STEP
        before = read_before(spark, state("clock"), batch_id, "watermark bigint")
        closed_before = before.agg(F.max("watermark")).first()[0]
        clock = batch.agg(F.max(F.coalesce(F.unix_seconds("now"), arrived))).first()[0]
        watermark = max(w for w in (closed_before, None if clock is None else clock - lateness, 0) if w is not None)

        records = valid_records(batch.where("now is null"), keep=("kafka_ts",))
        on_time = F.col("window_end") > F.greatest(arrived - lateness, F.lit(closed_before))
        kept = assign_windows(records, spec).where(on_time).select(*KEY, "event_time", "metrics", "window_end").persist()
        try:
            closed = nest_stats(close_windows(kept, batch_id, state("open"), spec, watermark), spec).persist()
            windows = fill_state.fill_batch(spark, closed, batch_id, state("fill"), spec, ttl, until=watermark)
            encode_windows(windows).write.mode("overwrite").parquet(os.path.join(out_dir, "windows", f"batch_id={batch_id}"))
            closed.unpersist()
        finally:
            kept.unpersist()
        write_version(spark.range(1).select(F.lit(watermark).cast("long").alias("watermark")), state("clock"), batch_id)

    both = messages.withColumn("now", F.lit(None).cast("timestamp")).unionByName(ticks.select("now"), allowMissingColumns=True)
    sink = both.writeStream.foreachBatch(advance).option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
    return sink.trigger(**(trigger or {"processingTime": "1 second"})).start()
