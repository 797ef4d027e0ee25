"""Tables that a stream replaces in every micro-batch, kept as ``folder/batch_id=<n>``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_before(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    """The newest complete version from before ``batch_id``, so that a repeated micro-batch sees the same; empty if none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    earlier = sorted((n for n in (int(name[9:]) for name in names if name.startswith("batch_id=")) if n < batch_id), reverse=True)
    for n in earlier:
        version = os.path.join(folder, f"batch_id={n}")
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")):
            return spark.read.schema(schema).parquet(version)
    # No rows, which Spark knows when it plans, so steps that read them cost nothing.
    return spark.range(1).where("false").select(F.from_json(F.lit(None).cast("string"), schema).alias("row")).select("row.*")


def read_newest(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The newest complete version; empty if there is none."""
    return read_before(spark, folder, 1 << 62, schema)


def write_version(table: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write the version of a micro-batch and read it back."""
    path = os.path.join(folder, f"batch_id={batch_id}")
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
