"""Candidate records -> validated slice records, and the reasons for rejecting the rest.

A record is valid when it is a JSON object whose tags carry snssai_sst and dnn
(present and non-null) and whose timestamp gives an instant in
[1970-01-01, 2100-01-01) UTC. Its group key is the exact text of
(snssai_sst, snssai_sd, dnn, event); snssai_sd and event default to ''.
Only number and boolean metric values are kept, as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicestat.functions.json import kind_of_schema
from slicestat.functions.metrics import classified_bag, numeric_metrics
from slicestat.functions.time import in_range, instant_of, raw_kind
from slicestat.sources.messages import MESSAGE_ID, candidates

KEY = ["snssai_sst", "snssai_sd", "dnn", "event"]
RECORD_ID = MESSAGE_ID + ["record_index"]

# Rejection reasons, in the order they are checked.
REASONS = ("malformed", "not_object", "missing_tag", "bad_time")


# The fields of a record that are used; JSON nulls and absent fields give null, and so does a record that is no object.
RECORD_TYPE = (
    "struct<tags:struct<snssai_sst:string,snssai_sd:string,dnn:string>,event:string,timestamp:variant,metrics:map<string,variant>>")


def _timed(df: DataFrame) -> DataFrame:
    """Add each candidate's timestamp field ``ts``, its kind ``ts_kind`` and the ``event_time`` it gives."""
    staged = df.withColumn("ts", F.col("record.timestamp")).withColumn("ts_type", F.schema_of_variant("ts"))
    value = lambda name, kind: F.when(F.col("ts_type") == name, F.try_variant_get("ts", "$", kind))
    staged = staged.select(
        "*", kind_of_schema(F.col("ts_type")).alias("ts_kind"), value("BIGINT", "bigint").alias("whole"),
        value("STRING", "string").alias("text")).drop("ts_type")
    # Exploded, so that filters on the event time don't parse it again.
    staged = staged.select("*", F.explode_outer(F.array(instant_of(*map(F.col, ("ts", "ts_kind", "whole", "text"))))).alias("instant"))
    return staged.withColumn("event_time", F.when(in_range(F.col("instant")), F.col("instant"))).drop("instant", "whole", "text")


def _fields(df: DataFrame) -> DataFrame:
    return _timed(df).select(
        *df.columns,
        F.col("record").isNotNull().alias("is_object"),
        F.col("record.tags.snssai_sst").alias("snssai_sst"),
        F.col("record.tags.dnn").alias("dnn"),
        F.coalesce("record.tags.snssai_sd", F.lit("")).alias("snssai_sd"),
        F.coalesce("record.event", F.lit("")).alias("event"),
        "event_time",
    )


def _reason():
    return (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("snssai_sst").isNull() | F.col("dnn").isNull(), F.lit("missing_tag"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )


def checked_candidates(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every candidate with its parsed key, event time and ``reason`` (null when valid)."""
    return _fields(candidates(messages, keep, record=RECORD_TYPE)).withColumn("reason", _reason())


def valid_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validated slice records.

    Columns: msg_id, kafka_partition, kafka_offset, record_index, snssai_sst,
    snssai_sd, dnn, event, event_time, metrics (map<string,double>), plus ``keep``.
    """
    checked = checked_candidates(messages, keep).where(F.col("reason").isNull())
    return checked.select(
        *RECORD_ID, *KEY, "event_time", numeric_metrics(F.col("record.metrics")).alias("metrics"), *keep
    )


def checked_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records and rejects from one pass over the messages.

    The columns of ``valid_records`` and ``reason``, which is null for valid records. A malformed
    message gives one row without a record_index.
    """
    checked = _fields(candidates(messages, keep, malformed=True, record=RECORD_TYPE))
    reason = F.when(F.col("malformed"), F.lit("malformed")).otherwise(_reason())
    index = F.when(~F.col("malformed"), F.col("record_index")).alias("record_index")
    return checked.select(
        *MESSAGE_ID, index, *KEY, "event_time", numeric_metrics(F.col("record.metrics")).alias("metrics"), reason.alias("reason"), *keep)


def rejected_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every malformed message and every invalid candidate, with the first failing reason.

    Columns: msg_id, kafka_partition, kafka_offset, record_index (null for a
    malformed message), reason, plus ``keep``.
    """
    return checked_records(messages, keep).where(F.col("reason").isNotNull()).select(*RECORD_ID, "reason", *keep)


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Number of rejected rows per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))


def require_tags(messages: DataFrame) -> DataFrame:
    """Object candidates carrying both required tags, whatever their time or metrics."""
    return (
        _fields(candidates(messages, record=RECORD_TYPE))
        .where(F.col("is_object") & F.col("snssai_sst").isNotNull() & F.col("dnn").isNotNull())
        .select(*RECORD_ID, "snssai_sst", "dnn")
    )


def event_times(messages: DataFrame) -> DataFrame:
    """Each object candidate's timestamp kind and normalised event time."""
    objects = candidates(messages, record=RECORD_TYPE).where(F.col("record").isNotNull())
    return _timed(objects).select(*RECORD_ID, raw_kind(F.col("ts"), F.col("ts_kind")).alias("raw_kind"), "event_time")


def slice_keys(records: DataFrame) -> DataFrame:
    """Identifying columns and the four-part group key of valid records."""
    return records.select(*RECORD_ID, *KEY)


def metric_values(messages: DataFrame) -> DataFrame:
    """Every metric entry of valid records, classified, with its usable double value.

    Columns: msg_id, kafka_partition, kafka_offset, record_index, event, metric,
    value_kind, value. Records whose metrics field is not an object give no rows.
    """
    checked = checked_candidates(messages).where(F.col("reason").isNull())
    entries = checked.select(*RECORD_ID, "event", F.explode(classified_bag(F.col("record.metrics"))).alias("metric", "e"))
    kind = F.col("e.kind")
    return entries.select(
        *RECORD_ID,
        "event",
        "metric",
        kind.alias("value_kind"),
        F.when(kind.isin("number", "boolean"), F.try_variant_get(F.col("e.v"), "$", "double")).alias("value"),
    )


def skipped_metric_values(values: DataFrame) -> DataFrame:
    """Metric entries the statistics ignore, counted per event, metric and kind."""
    return (
        values.where(~F.col("value_kind").isin("number", "boolean"))
        .groupBy("event", "metric", "value_kind")
        .agg(F.count(F.lit(1)).alias("skipped"))
    )


def unpivot_metrics(records: DataFrame) -> DataFrame:
    """One row per numeric metric value of each valid record."""
    return records.select(*KEY, "event_time", F.explode("metrics").alias("metric", "value"))


def slice_profiles(records: DataFrame) -> DataFrame:
    """Per group: records, records with a numeric metric, first and last event time."""
    return records.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.size("metrics") > 0, F.lit(1))).alias("with_metrics"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
