"""Windows whose level differs from that of the time before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY


def level_alerts(windows: DataFrame, size: int, reach: int, least: int = 30, limit: float = 3.0) -> DataFrame:
    """Rows of flat tumbling ``windows`` whose mean lies far from the usual values of their group and metric.

    Usual are all values of the ``reach`` seconds before the window, put together from the statistics of
    those windows, so no record is read again; ``reach`` is a multiple of the window ``size``. The score
    counts standard errors between the two means. A row is an alert if there are ``least`` usual values,
    not all equal, and its score is above ``limit`` or below ``-limit``.
    """
    before = Window.partitionBy(*KEY, "metric").orderBy("window_end").rangeBetween(-reach, -size)
    total = lambda value: F.aggregate("earlier", F.lit(0.0), lambda sum_, w: sum_ + value(w))
    apart = lambda w: w["mean"] - F.col("usual_mean")
    squares = total(lambda w: w["std"] * w["std"] * (w["count"] - 1) + apart(w) * apart(w) * w["count"])
    # Spark may work out scores before it drops rows with too few values, so no division may fail.
    error = F.try_divide(F.col("usual_std"), F.sqrt("count"))
    scored = (
        windows.where("metric is not null")
        .withColumn("usual_count", F.sum("count").over(before))
        .withColumn("least_usual", F.min("min").over(before))
        .withColumn("most_usual", F.max("max").over(before))
        .withColumn("earlier", F.collect_list(F.struct("mean", "std", "count")).over(before))
        .where((F.col("usual_count") >= max(least, 2)) & (F.col("least_usual") < F.col("most_usual")))
        .withColumn("usual_mean", F.try_divide(total(lambda w: w["mean"] * w["count"]), F.col("usual_count")))
        .withColumn("usual_std", F.sqrt(F.try_divide(squares, F.col("usual_count") - 1)))
        .withColumn("score", F.try_divide(F.col("mean") - F.col("usual_mean"), error))
    )
    return scored.where((F.abs("score") > limit) & ~F.isnan("score")).select(
        *KEY, "window_start", "window_end", "metric", "mean", "count", "usual_mean", "usual_std", "usual_count", "score")
