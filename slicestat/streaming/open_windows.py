"""Statistics of windows that have not closed yet, kept from one micro-batch to the next.

They wait in a table in mergeable form: one row per group, window and metric, however many records
there were. Every micro-batch adds its own records, hands out the windows that have closed and writes
the next version of the table. A window whose records all come in the micro-batch that closes it never
enters the table. A repeated micro-batch starts from the same version and gives the same windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY, merge_stats, metric_stats
from slicestat.operators.windows import WindowSpec
from slicestat.streaming.versions import read_before, write_version

OPEN_SCHEMA = ", ".join(f"{k} string" for k in KEY) + (
    ", window_end bigint, metric string, rows bigint, count bigint, mean double, min double, max double, std double, last_seen bigint")


def close_windows(records: DataFrame, batch_id: int, state_dir: str, spec: WindowSpec, watermark: int) -> DataFrame:
    """Rows like those of ``metric_stats`` for every window that ends by ``watermark`` (epoch seconds).

    ``records`` has one row per record and window, with ``window_end``. It is read several times, so
    the caller keeps it cached or in a table.
    """
    waiting = read_before(records.sparkSession, state_dir, batch_id, OPEN_SCHEMA)
    newest = waiting.agg(F.max("window_end")).first()[0]
    if newest is None:
        stats = metric_stats(records, spec, assigned=True)
    else:
        # Later windows have nothing to be merged with.
        shared = F.col("window_end") <= newest
        fresh = metric_stats(records.where(shared), spec, assigned=True).select(waiting.columns)
        merged = merge_stats(waiting.unionByName(fresh), [*KEY, "window_end"])
        stats = merged.unionByName(metric_stats(records.where(~shared), spec, assigned=True))
    write_version(stats.where(F.col("window_end") > watermark).select(waiting.columns), state_dir, batch_id)
    return stats.where(F.col("window_end") <= watermark)
