"""The windowing service as a Structured Streaming job.

raw messages (Kafka or a folder of landed files)
  -> decode and validate (rejects go to their own sink)
  -> late records sorted out, per-slice window statistics of all others
  -> optional zero-fill with a group TTL (state kept in the checkpoint folder)
  -> optional field policy
  -> one JSON message per window (a folder or a Kafka topic), and an optional callback

Each closed window is published once: the window sink writes every micro-batch
to its own folder ``batch_id=<n>`` (overwritten when Spark retries the batch),
and Spark's checkpoint records which batches are done, so a stop and restart
neither loses nor repeats a window.

A record is late once its window ended at or before the watermark in force for
its micro-batch (the greatest earlier event time minus the lateness). Spark's own
filter uses the previous micro-batch's watermark, so by default the service gates
records itself (``late_gate``), writing the late ones to a side table, and publishes
each window in the micro-batch that closes it (``open_windows``).
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicestat.config import configure
from slicestat.operators import policy as pol
from slicestat.operators.stats import BOUNDS, KEY, METRICS_TYPE, encode_windows, nest_stats, window_records
from slicestat.operators.windows import WindowSpec
from slicestat.sources.messages import RAW_SCHEMA, write_kafka
from slicestat.sources.records import REASONS, RECORD_ID, checked_records, rejected_records, valid_records
from slicestat.streaming import fill_state, late_gate, open_windows


@dataclass(frozen=True)
class ServiceConfig:
    """Parameters of one deployment of the service."""

    spec: WindowSpec = WindowSpec(60)
    lateness: int = 10
    empty: str = "SKIP"
    ttl: int | None = None
    policy: pol.Policy | None = None
    # The policy rules as they are now, with the column in_force_from. They are read again for every
    # micro-batch, and each window is judged by those in force when it ends.
    rules: Callable[[], DataFrame] | None = None
    # Count messages with the same payload once, however far apart they arrive.
    deduplicate: bool = False
    # "batch": a record is late once its window ended at or before the watermark in
    # force for its own micro-batch (gated in late_gate); "minute": the same for each minute
    # of broker time, however many a micro-batch holds; "spark": Spark's own filter, which
    # uses the previous micro-batch's watermark.
    late_rule: str = "batch"

    def __post_init__(self):
        if self.empty not in ("SKIP", "ZERO_FILL"):
            raise ValueError(f"unknown empty-window strategy {self.empty!r}")
        if self.late_rule not in ("batch", "minute", "spark"):
            raise ValueError(f"unknown late-record rule {self.late_rule!r}")
        if self.policy is not None and self.rules is not None:
            raise ValueError("give either a fixed policy or rules that may change")
        if self.deduplicate and self.late_rule == "spark":
            raise ValueError("copies are recognised by the gate, which late_rule='spark' leaves out")
        if self.lateness < 0:
            raise ValueError("lateness must be >= 0")


def read_landed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed broker messages: a folder of Parquet files with the raw schema, or one file."""
    configure(spark)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
        # Streams read folders only.
        return reader.option("pathGlobFilter", file.getName()).parquet(file.getParent().toString())
    return reader.parquet(path)


def _grid_start(spec: WindowSpec) -> str:
    """Spark's window startTime for windows ending at origin + k * slide."""
    return f"{((spec.origin or 0) - spec.size) % spec.slide} seconds"


def window_stream(records: DataFrame, spec: WindowSpec, lateness: int) -> DataFrame:
    """Streaming per-metric window statistics: one row per group, closed window and metric.

    Records explode into one marker entry (metric null, counting the records)
    plus one entry per numeric metric and aggregate per (group, window, metric)
    under the event-time watermark, in append mode. All rows of a window close
    in the same micro-batch, so the nesting into one row per window
    (``operators.stats.nest_stats``) runs per micro-batch without state; the
    only state kept is one partial aggregate per open (group, window, metric).
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("double").alias("value")))
    entries = F.concat(marker, F.map_entries("metrics"))
    timed = records.withWatermark("event_time", f"{lateness} seconds")
    win = F.window("event_time", f"{spec.size} seconds", f"{spec.slide} seconds", _grid_start(spec))
    exploded = timed.select("*", win.alias("window")).select(*KEY, "window", F.unix_seconds("event_time").alias("t"), F.inline(entries))
    per_metric = exploded.groupBy(*KEY, "window", F.col("key").alias("metric")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"),
        F.max("t").alias("last_seen"),
    )
    out = per_metric.select(
        *KEY, F.unix_seconds(F.col("window.end")).alias("window_end"), "metric", "rows", "count", "mean", "min", "max",
        "std", "last_seen",
    )
    if spec.origin is not None:
        out = out.where(F.col("window_end") > F.lit(spec.origin))
    return out


def print_windows(windows: DataFrame, batch_id: int) -> None:
    """Default callback: print the micro-batch's window records.

    Rows are streamed to the driver one partition at a time, so printing a large
    micro-batch never holds all of it in driver memory.
    """
    for r in windows.toLocalIterator():
        print(f"batch {batch_id}: {r.asDict(recursive=True)}")


def start_service(
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    config: ServiceConfig = ServiceConfig(),
    handler: Callable[[DataFrame, int], None] | None = print_windows,
    publish: bool = True,
    trigger: dict | None = None,
    kafka: tuple[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start the service and return its queries: one, or two with ``late_rule="spark"``, where rejects have their own.

    ``messages`` is a streaming DataFrame with the raw schema. Windows are
    written as JSON messages to ``out_dir/windows/batch_id=<n>`` and rejects
    to ``out_dir/rejected`` (per micro-batch counts by reason appear in the
    first query's progress as observed metrics ``rejects``); late records go
    to ``out_dir/late``. With ``kafka=(servers, topic)`` the messages are also
    produced to that topic (at least once). ``handler(window_records,
    batch_id)`` receives each micro-batch's windows; by default they are
    printed, and ``handler=None`` turns that off.
    """
    trigger = trigger or {"processingTime": "0 seconds"}
    counts = [F.count("reason").alias("rejected")] + [
        F.count(F.when(F.col("reason") == F.lit(r), F.lit(1))).alias(r) for r in REASONS
    ]
    reject_dir = os.path.join(out_dir, "rejected")
    state_dir = os.path.join(checkpoint_dir, "fill_state")
    window_dir = os.path.join(out_dir, "windows")

    # Windows that are only written are read once, so keeping them in memory would be in vain.
    reused = config.empty == "ZERO_FILL" or any(x is not None for x in (config.policy, config.rules, handler, kafka))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = os.path.join(window_dir, f"batch_id={batch_id}")
        table = nested = nest_stats(batch, config.spec)
        if reused:
            nested.persist()
        try:
            if publish and handler is None and kafka is None and _complete(spark, target):
                # Published before a restart; the micro-batch is being replayed from the checkpoint.
                if config.empty == "ZERO_FILL":
                    fill_state.fill_batch(spark, nested, batch_id, state_dir, config.spec, config.ttl)
                return
            if config.empty == "ZERO_FILL":
                table = fill_state.fill_batch(spark, nested, batch_id, state_dir, config.spec, config.ttl)
            if config.policy is not None:
                table = pol.policy_apply(table, config.policy)
            if config.rules is not None:
                table = pol.apply_in_force(table, config.rules())
            if publish and (handler is not None or kafka is not None):
                table = table.persist()
            if publish:
                encoded = encode_windows(table)
                encoded.write.mode("overwrite").parquet(target)
                if kafka is not None:
                    write_kafka(encoded, *kafka)
            if handler is not None:
                handler(window_records(table), batch_id)
        finally:
            table.unpersist()
            nested.unpersist()

    if config.late_rule != "spark":
        gate_dir = os.path.join(checkpoint_dir, "gate")
        late_dir = os.path.join(out_dir, "late")

        def advance(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            # Rejects and records come from one decoding of the messages.
            batch = batch.persist()
            try:
                rejected = batch.where("reason is not null").select(*RECORD_ID, "reason", "kafka_ts")
                rejected.write.mode("overwrite").parquet(os.path.join(reject_dir, f"batch_id={batch_id}"))
                late_gate.gate_batch(
                    batch.where("reason is null"), batch_id, gate_dir, late_dir, config.spec, config.lateness,
                    by_minute=config.late_rule == "minute", once=config.deduplicate)
            finally:
                batch.unpersist()
            kept = late_gate.in_all_windows(late_gate.kept_in(spark, gate_dir, batch_id), config.spec)
            watermark = late_gate.watermark_after(spark, gate_dir, batch_id, config.lateness) // late_gate.MICROS
            publish_batch(
                open_windows.close_windows(kept, batch_id, os.path.join(checkpoint_dir, "open"), config.spec, watermark), batch_id)

        keep = ("kafka_ts", "digest") if config.deduplicate else ("kafka_ts",)
        return [
            checked_records(messages.withColumn("digest", F.sha2("value", 256)), keep)
            .observe("rejects", *counts)
            .writeStream.foreachBatch(advance)
            .option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
            .trigger(**trigger)
            .start()
        ]
    rejects = (
        rejected_records(messages, keep=("kafka_ts",))
        .observe("rejects", *counts)
        .writeStream.format("parquet")
        .option("path", reject_dir)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "rejected"))
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    sink = (
        window_stream(valid_records(messages), config.spec, config.lateness)
        .writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "windows"))
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    return [rejects, sink]


def _complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a finished write (its ``_SUCCESS`` marker)."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_late(spark: SparkSession, out_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records a service run dropped as late: the window each missed and the watermark that closed it.

    ``keep`` may name parts of the group key to add.
    """
    return spark.read.parquet(os.path.join(out_dir, "late")).select(*late_gate.LATE_COLUMNS, *keep)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The JSON window messages a service run has published to ``out_dir``."""
    return spark.read.parquet(os.path.join(out_dir, "windows"))


def published_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published windows parsed back into window-table columns (for checks and consumers)."""
    return parse_windows(read_published(spark, out_dir))


def parse_windows(encoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The window table behind JSON messages that ``encode_windows`` wrote, after the columns in ``keep``."""
    fields = ", ".join(f"{b} bigint" for b in (*BOUNDS, "sample_count"))
    doc = F.from_json("value", f"{fields}, metrics {METRICS_TYPE.simpleString()}")
    return encoded.select(*keep, *KEY, doc.alias("doc")).select(
        *keep, *KEY, *[F.col("doc")[f].alias(f) for f in (*BOUNDS, "sample_count", "metrics")])
