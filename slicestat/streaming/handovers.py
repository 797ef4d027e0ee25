"""What handovers do to a slice's throughput, reported while telemetry arrives.

Records pass the service's late gate. A handover report waits until no record near it can come any
more; then its row is written, once. Two small tables carry over from one micro-batch to the next:
waiting reports, and downlink rates by time, which are forgotten when no later report can need them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slicestat.operators.impact import before_and_after
from slicestat.operators.sessions import SLICE
from slicestat.operators.windows import MICROS, WindowSpec
from slicestat.sources.records import valid_records
from slicestat.streaming import late_gate, versions

#: Seconds before and after a handover report that are compared.
REACH = 300
_SLICE = ", ".join(f"{k} string" for k in SLICE)
REPORT_SCHEMA = f"msg_id bigint, record_index int, {_SLICE}, event_time timestamp, handovers double"
RATE_SCHEMA = f"{_SLICE}, event_time timestamp, n bigint, total double"
IMPACT_SCHEMA = f"{REPORT_SCHEMA}, before_count bigint, before_mean double, after_count bigint, after_mean double"


def _metric(name: str):
    return F.try_element_at("metrics", F.lit(name))


def handover_reports(records: DataFrame) -> DataFrame:
    """Mobility records that report at least one handover."""
    found = records.where("event = 'UE_MOBILITY'").withColumn("handovers", _metric("handover_count")).where("handovers > 0")
    return found.select("msg_id", "record_index", *SLICE, "event_time", "handovers")


def downlink_rates(records: DataFrame) -> DataFrame:
    """Number and sum of the downlink rates that a slice reported at each time."""
    found = records.where("event = 'PERF_DATA'").select(*SLICE, "event_time", _metric("thrputDl_mbps").alias("rate"))
    return found.where("rate is not null").groupBy(*SLICE, "event_time").agg(F.count("*").alias("n"), F.sum("rate").alias("total"))


def start_handover_impact(
    messages: DataFrame, out_dir: str, checkpoint_dir: str, spec: WindowSpec, lateness: int, by_minute: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a row for every handover report to ``out_dir/impact``, as soon as it is final.

    Records are late as in the windowing service with tumbling windows ``spec``; late ones take no part. Each
    micro-batch has folders of its own, so one that is repeated after a stop replaces its rows.
    """
    gate_dir = os.path.join(checkpoint_dir, "gate")
    waiting_dir, rates_dir = os.path.join(checkpoint_dir, "waiting"), os.path.join(checkpoint_dir, "rates")
    at = F.unix_micros("event_time")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            late_gate.gate_batch(batch, batch_id, gate_dir, os.path.join(out_dir, "late"), spec, lateness, by_minute)
        finally:
            batch.unpersist()
        kept = late_gate.kept_in(spark, gate_dir, batch_id)
        watermark = late_gate.watermark_after(spark, gate_dir, batch_id, lateness)
        reports = versions.read_before(spark, waiting_dir, batch_id, REPORT_SCHEMA).unionByName(handover_reports(kept))
        rates = versions.read_before(spark, rates_dir, batch_id, RATE_SCHEMA).unionByName(downlink_rates(kept))
        # A kept record ends its window after the watermark, so it is at most one window older.
        final = at + (REACH + spec.size) * MICROS <= watermark
        due = reports.where(final)
        near = before_and_after(due, rates, SLICE, REACH)
        due.join(near, [*SLICE, "event_time"]).select(*_names(IMPACT_SCHEMA)).write.mode("overwrite").parquet(
            os.path.join(out_dir, "impact", f"batch_id={batch_id}"))
        versions.write_version(reports.where(~final), waiting_dir, batch_id)
        versions.write_version(rates.where(at > watermark - (2 * REACH + spec.size) * MICROS), rates_dir, batch_id)

    query = valid_records(messages, keep=("kafka_ts",)).writeStream.foreachBatch(add)
    query = query.option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
    return query.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def read_impact(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written so far; none before the first micro-batch."""
    folder = os.path.join(out_dir, "impact")
    late_gate.ensure_folder(spark, folder)
    return spark.read.schema(IMPACT_SCHEMA).parquet(folder).select(*_names(IMPACT_SCHEMA))
