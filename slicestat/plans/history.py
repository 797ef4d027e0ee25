"""Published window history: merging recomputed windows into it.

The history is a table of flat per-metric window rows (the shape of
``operators.stats.flatten`` plus ``origin``). A merge replaces every window whose
key (four tags, bounds and duration; null tags equal) has a recomputed
version, inserts new windows and keeps the rest.

On storage the table is a folder of immutable versions ``v=<n>``; a merge reads
the newest version and writes the next one, so readers never see a half-written
table and rerunning a merge with the same inputs yields the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY, LONG_COLUMNS

WINDOW_KEY = KEY + ["window_start", "window_end", "window_duration_seconds"]
HISTORY_COLUMNS = LONG_COLUMNS + ["origin"]


def merge_windows(history: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Recomputed rows (origin 'recomputed') plus history rows of windows not recomputed (origin 'history').

    The anti join compares keys null-safely; both sides are shuffled on the
    window key, so neither needs to fit in memory.
    """
    fresh = recomputed.select(*LONG_COLUMNS).withColumn("origin", F.lit("recomputed"))
    keys = recomputed.select(*WINDOW_KEY).distinct()
    cond = [history[c].eqNullSafe(keys[c]) for c in WINDOW_KEY]
    kept = history.join(keys, cond, "left_anti").select(*LONG_COLUMNS).withColumn("origin", F.lit("history"))
    return fresh.unionByName(kept)


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    out = []
    for st in fs.listStatus(jvm_path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a history table, or None when there is none."""
    versions = _versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table, f"v={versions[-1]}"))


def upsert_history(spark: SparkSession, table: str, recomputed: DataFrame, seed: DataFrame | None = None) -> str:
    """Merge ``recomputed`` windows into the history table at ``table``; returns the new version's path.

    ``seed`` supplies the history when the table has no version yet (for example
    the deduplicated output topic).
    """
    current = read_history(spark, table)
    if current is None:
        if seed is None:
            current = recomputed.limit(0).select(*LONG_COLUMNS).withColumn("origin", F.lit("history"))
        else:
            current = seed.select(*LONG_COLUMNS).withColumn("origin", F.lit("history"))
    merged = merge_windows(current.select(*LONG_COLUMNS), recomputed)
    versions = _versions(spark, table)
    path = os.path.join(table, f"v={(versions[-1] + 1) if versions else 0}")
    merged.write.mode("overwrite").parquet(path)
    return path
