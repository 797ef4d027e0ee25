"""Per-micro-batch late-record gate for the streaming service.

A record's contribution to a window is late when the window's end is at or
before the watermark in force for the record's micro-batch: the greatest event
time of all earlier micro-batches minus the allowed lateness. Spark's streaming
aggregation filters late rows with the previous micro-batch's watermark, which
keeps records whose window closes in their own micro-batch, so the service gates
records itself before they reach the aggregation.

Each micro-batch of valid records is split into ``kept/batch_id=<n>`` under the gate
folder and ``batch_id=<n>`` under the late-records folder. A record that is late for some
of its windows still counts in all later ones, so it is kept once, with the end of the first
window that takes it; the late folder has a row for every window missed. With ``by_minute`` the rule holds
per minute of broker time instead of per micro-batch, so the result doesn't depend
on how many messages a trigger takes. The greatest event times so far are stored as
``marks/batch_id=<n>``; a micro-batch reads the newest marks before its own id, so a
retried micro-batch rewrites the same output. The statistics are then computed from ``kept``:
the windows of a kept record end after the watermark of all earlier micro-batches, so none
of them has been published yet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicestat.operators.stats import KEY
from slicestat.operators.windows import WindowSpec, assign_windows
from slicestat.streaming.versions import read_before, write_version

MICROS = 1_000_000

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("record_index", T.IntegerType()),
        T.StructField("snssai_sst", T.StringType()),
        T.StructField("snssai_sd", T.StringType()),
        T.StructField("dnn", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("window_end", T.LongType()),
    ]
)
MARKS_SCHEMA = "step bigint, max_us bigint"
SEEN_SCHEMA = "digest string, last_end bigint"
LATE_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "record_index", "event_time", "window_end", "watermark"]
RECORD_COLUMNS = [f.name for f in KEPT_SCHEMA.fields if f.name != "window_end"]


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def ensure_folder(spark: SparkSession, path: str) -> None:
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def _latest_marks(spark: SparkSession, marks_dir: str, before: int) -> DataFrame | None:
    """Greatest event time of the newest step (minute or micro-batch) and of all before it."""
    jpath, fs = _fs(spark, marks_dir)
    best = None
    if fs.exists(jpath):
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if name.startswith("batch_id=") and name[9:].isdigit() and int(name[9:]) < before:
                done = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if fs.exists(done) and (best is None or int(name[9:]) > best):
                    best = int(name[9:])
    if best is None:
        return None
    return spark.read.schema(MARKS_SCHEMA).parquet(os.path.join(marks_dir, f"batch_id={best}"))


def _keep_once(kept: DataFrame, gate_dir: str, batch_id: int) -> None:
    """Store the kept records of a micro-batch as a whole and never twice.

    The files are written aside and appear in ``kept`` by one rename, so a reader sees all of
    them or none; a repeated micro-batch finds its folder there and writes nothing.
    """
    spark = kept.sparkSession
    target, fs = _fs(spark, os.path.join(gate_dir, "kept", f"batch_id={batch_id}"))
    if fs.exists(target):
        return
    aside = os.path.join(gate_dir, "staging", f"batch_id={batch_id}")
    kept.write.mode("overwrite").parquet(aside)
    ensure_folder(spark, os.path.join(gate_dir, "kept"))
    if not fs.rename(_fs(spark, aside)[0], target):
        raise OSError(f"could not move {aside} to {target}")


def _first_copies(records: DataFrame, seen: DataFrame) -> DataFrame:
    """Records of the first message with each payload, leaving out payloads in ``seen``."""
    own = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "msg_id")
    copies = Window.partitionBy("digest", "record_index").orderBy(own)
    fresh = records.join(seen.select("digest"), "digest", "left_anti")
    return fresh.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")


def _remember(first: DataFrame, seen: DataFrame, spec: WindowSpec, closed: DataFrame) -> DataFrame:
    """Payloads with a window that may still take records: copies of all others are late anyway."""
    last = spec.last_end(F.unix_micros("event_time"))
    fresh = first.groupBy("digest").agg(F.max(last).alias("last_end"))
    watermark = F.coalesce(closed.agg(F.max("watermark_us")).scalar(), F.lit(0))
    return fresh.union(seen).where(F.col("last_end") * MICROS > watermark)


def gate_batch(
    batch: DataFrame, batch_id: int, gate_dir: str, late_dir: str, spec: WindowSpec, lateness: int, by_minute: bool = False,
    once: bool = False,
) -> None:
    """Split one micro-batch of valid records into kept records and late rows (``late_dir``).

    The caller keeps ``batch`` cached, since it is read for the watermarks, the kept rows and the late ones.
    With ``once``, only the first of all messages with the same payload counts; ``digest`` is the payload's hash.
    """
    spark = batch.sparkSession
    marks_dir, seen_dir = os.path.join(gate_dir, "marks"), os.path.join(gate_dir, "seen")
    if once:
        known = read_before(spark, seen_dir, batch_id, SEEN_SCHEMA)
        batch = first = _first_copies(batch, known).persist()
    step = F.floor(F.unix_seconds("kafka_ts") / 60) if by_minute else F.lit(batch_id).cast("long")
    records = batch.select(*RECORD_COLUMNS, step.alias("step"), *(["digest"] if once else []))
    try:
        seen = records.select("step", F.unix_micros("event_time").alias("max_us"))
        earlier_marks = _latest_marks(spark, marks_dir, batch_id)
        if earlier_marks is not None:
            seen = seen.union(earlier_marks)
        steps = seen.groupBy("step").agg(F.max("max_us").alias("max_us")).persist()
        before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        watermarks = steps.select("step", (F.max("max_us").over(before) - lateness * MICROS).alias("watermark_us"))
        if once:
            write_version(_remember(records, known, spec, watermarks), seen_dir, batch_id)
        # One row a minute or micro-batch, so records needn't be shuffled to meet their watermark.
        timed = records.join(F.broadcast(watermarks), "step", "left")
        at = F.unix_micros("event_time")
        first_open = F.greatest(spec.first_end(at), spec.first_end(F.col("watermark_us")), F.lit(spec.first_possible_end))
        kept = timed.withColumn("window_end", first_open).where(F.col("window_end") <= spec.last_end(at))
        _keep_once(kept.select(*RECORD_COLUMNS, "window_end"), gate_dir, batch_id)
        assign_windows(timed, spec).where(F.col("window_end") * MICROS <= F.col("watermark_us")).select(
            "msg_id", "kafka_partition", "kafka_offset", "record_index", "event_time", "window_end",
            (F.col("watermark_us") / float(MICROS)).alias("watermark"), *KEY,
        ).write.mode("overwrite").parquet(os.path.join(late_dir, f"batch_id={batch_id}"))
        newest = steps.agg(F.max("step")).first()[0]
        # A later micro-batch may go on with the newest step, so that one is kept apart from all before.
        marks = steps.groupBy(F.greatest("step", F.lit(newest).cast("long") - 1).alias("step")).agg(F.max("max_us").alias("max_us"))
        marks.coalesce(1).write.mode("overwrite").parquet(os.path.join(marks_dir, f"batch_id={batch_id}"))
        steps.unpersist()
    finally:
        if once:
            first.unpersist()


def kept_in(spark: SparkSession, gate_dir: str, batch_id: int) -> DataFrame:
    """The kept records of one gated micro-batch."""
    return spark.read.schema(KEPT_SCHEMA).parquet(os.path.join(gate_dir, "kept", f"batch_id={batch_id}"))


def in_all_windows(kept: DataFrame, spec: WindowSpec) -> DataFrame:
    """One row per kept record and window that takes it."""
    if spec.tumbling:
        return kept
    ends = F.sequence("window_end", spec.last_end(F.unix_micros("event_time")), F.lit(spec.slide).cast("long"))
    return kept.withColumn("window_end", F.explode(ends))


def watermark_after(spark: SparkSession, gate_dir: str, batch_id: int, lateness: int) -> int:
    """The watermark, in microseconds, that a gated micro-batch leaves to the next; 0 before the first record."""
    marks = _latest_marks(spark, os.path.join(gate_dir, "marks"), batch_id + 1)
    latest = None if marks is None else marks.agg(F.max("max_us")).first()[0]
    return 0 if latest is None else latest - lateness * MICROS
