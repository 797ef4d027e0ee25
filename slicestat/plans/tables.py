"""Helpers for materialising intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slicestat.config import checkpoint_root, run_folder


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lives under the shared ``spark.checkpoint.dir``, so a lost
    executor re-reads it instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Like ``materialise``, in less space: columns are compressed, and the shuffle files
    behind the table go as soon as it is written.
    """
    spark = df.sparkSession
    path = run_folder(spark, "tables")
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)
