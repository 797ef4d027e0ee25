"""The streaming service's output, recomputed in batch from the landed input topic.

The service reads the topic in micro-batches; the watermark in force for a
micro-batch is the greatest event time of valid records in all earlier
micro-batches minus the allowed lateness (none for the first). A record's
contribution to a window is dropped as late when that window's end is at or
before the watermark of the record's micro-batch; a window is emitted once the
watermark reaches its end, and after the last micro-batch the watermark becomes
the greatest event time overall minus the lateness.

Replaying that rule in batch gives, for an already landed topic, exactly what the
service emitted (or should have): an audit of the published output and a way to
rebuild it. Landed messages are assigned to micro-batches by their broker time
(``batch_seconds`` of ``kafka_ts`` per micro-batch, one minute by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY, window_table
from slicestat.operators.windows import WindowSpec, assign_windows

MICROS = 1_000_000


def with_batch(records: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Add ``batch``: the micro-batch of each record, from its message's broker time."""
    return records.withColumn("batch", F.floor(F.unix_micros("kafka_ts") / F.lit(batch_seconds * MICROS)))


def batch_watermarks(records: DataFrame, lateness: int, lag: int = 1) -> DataFrame:
    """Per micro-batch: the watermark that decides lateness (microseconds, null when none).

    ``records`` carry ``batch`` and ``event_time``. With ``lag=1`` it is the
    watermark in force for the micro-batch (from all earlier micro-batches);
    ``lag=2`` gives the watermark of the micro-batch before, which is the one
    Spark's streaming aggregation filters late rows with. Returns
    (batch, watermark_us).
    """
    per_batch = records.groupBy("batch").agg(F.max(F.unix_micros("event_time")).alias("max_us"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -lag)
    return per_batch.select(
        "batch", (F.max("max_us").over(earlier) - F.lit(lateness * MICROS)).alias("watermark_us")
    )


def final_watermark_us(records: DataFrame, lateness: int):
    """Scalar subquery: the greatest event time (microseconds) minus the lateness."""
    return records.agg(F.max(F.unix_micros("event_time")) - F.lit(lateness * MICROS)).scalar()


def contributions(
    records: DataFrame, spec: WindowSpec, lateness: int, batch_seconds: int = 60, lag: int = 1
) -> DataFrame:
    """Every (record, window) pair with the watermark of its micro-batch and whether it is late.

    Columns: the record's columns, batch, window_end, watermark_us, late.
    """
    batched = with_batch(records, batch_seconds)
    marks = batch_watermarks(batched, lateness, lag)
    joined = assign_windows(batched, spec).join(marks, "batch", "left")
    late = F.coalesce(F.col("window_end") * F.lit(MICROS) <= F.col("watermark_us"), F.lit(False))
    return joined.withColumn("late", late)


def stream_window_table(
    records: DataFrame, spec: WindowSpec, lateness: int, batch_seconds: int = 60, key: list[str] = KEY, lag: int = 1
) -> DataFrame:
    """Window table of the windows the service emits: kept contributions, closed by the final watermark."""
    kept = contributions(records, spec, lateness, batch_seconds, lag).where(~F.col("late"))
    closed = F.col("window_end") * F.lit(MICROS) <= final_watermark_us(records, lateness)
    return window_table(kept.where(closed), spec, key, assigned=True)


def late_records(records: DataFrame, spec: WindowSpec, lateness: int, batch_seconds: int = 60) -> DataFrame:
    """Each record contribution dropped as late, with the window it missed and the watermark.

    Columns: msg_id, kafka_partition, kafka_offset, record_index, event_time,
    window_end, watermark (epoch seconds, double).
    """
    late = contributions(records, spec, lateness, batch_seconds).where(F.col("late"))
    return late.select(
        "msg_id", "kafka_partition", "kafka_offset", "record_index", "event_time", "window_end",
        (F.col("watermark_us") / F.lit(float(MICROS))).alias("watermark"),
    )
