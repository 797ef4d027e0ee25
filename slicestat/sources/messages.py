"""Raw broker messages: reading, decoding and splitting envelopes into candidate records.

A message is one broker record whose ``value`` should be UTF-8 JSON holding one
telemetry record or an array of them. Columns of the raw schema:
msg_id, topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicestat.config import configure
from slicestat.functions.json import decode_json, holds_one_value, text_kind, variant_kind, wrap_json

RAW_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

MESSAGE_ID = ["msg_id", "kafka_partition", "kafka_offset"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed broker messages stored as Parquet with the raw schema.

    Decoding is CPU-bound, so a table that the scan cannot split into at least
    one task per core (few files and row groups) is spread round-robin before
    it is parsed; a table that already splits finely is read as is, with no
    shuffle.
    """
    configure(spark)
    df = spark.read.parquet(path)
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    stream: bool = True,
    starting_timestamp: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Messages straight from a Kafka topic, renamed to the raw schema.

    Needs the Spark Kafka connector on the classpath. Kafka assigns no landing
    id, so ``msg_id`` is derived from partition and offset. A replay from a
    point in time passes ``starting_timestamp`` (epoch seconds; the broker time
    of the first message read), typically with ``trigger(availableNow=True)``;
    ``max_offsets_per_trigger`` bounds the size of each micro-batch.
    """
    configure(spark)
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(int(starting_timestamp) * 1000))
    else:
        reader = reader.option("startingOffsets", starting)
    if max_offsets_per_trigger is not None and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = reader.load()
    return df.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch DataFrame with a ``value`` column to a Kafka topic, unkeyed."""
    (
        df.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload``: the decoded JSON value, null when the message is malformed."""
    return messages.withColumn("payload", decode_json(F.col("value")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is valid UTF-8 JSON, with the kind of JSON value held.

    Columns: msg_id, kafka_partition, kafka_offset, json_kind.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return (
        messages.where(decode_json(F.col("value")).isNotNull())
        .select(*MESSAGE_ID, text.alias("text"))
        .select(*MESSAGE_ID, text_kind(F.col("text")).alias("json_kind"))
    )


def candidates(messages: DataFrame, keep: tuple[str, ...] = (), malformed: bool = False, record: str = "variant") -> DataFrame:
    """Split decoded payloads into candidate records of the type ``record``; a value of another kind gives null.

    An array yields one candidate per element (``record_index`` its position);
    any other JSON value is one candidate with index 0; an empty array yields none.
    Messages with a null value or a payload that is not one valid UTF-8 JSON value yield
    nothing, or with ``malformed`` one row each, which the column of that name marks.
    """
    # A column of its own, so that each payload is parsed once.
    wrapped = messages.select(*MESSAGE_ID, *keep, wrap_json(F.col("value")).alias("wrapped"))
    decoded = wrapped.withColumn("malformed", ~F.coalesce(holds_one_value(F.col("wrapped")), F.lit(False)))
    # Records are taken from the parsed text as they are needed, since every variant cut out of another is a copy.
    payload = lambda kind: F.try_variant_get("wrapped", "$[0]", kind)
    items = F.when(~F.col("malformed"), F.coalesce(payload(f"array<{record}>"), F.array(payload(record))))
    if malformed:
        items, keep = F.coalesce(items, F.array(F.lit(None).cast(record))), (*keep, "malformed")
    # The outer form keeps Spark from filtering by ``items`` first, which would parse twice.
    split = decoded.select(*MESSAGE_ID, *keep, F.posexplode_outer(items).alias("record_index", "record"))
    return split.where(F.col("record_index").isNotNull()).withColumn("record_index", F.col("record_index").cast("int"))


def flatten_envelope(messages: DataFrame) -> DataFrame:
    """Candidate records with the JSON kind of each element.

    Columns: msg_id, kafka_partition, kafka_offset, record_index, element_kind.
    """
    return candidates(messages).select(
        *MESSAGE_ID, "record_index", variant_kind(F.col("record")).alias("element_kind")
    )
