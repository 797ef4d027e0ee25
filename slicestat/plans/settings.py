"""Deployment settings: raw environment strings -> typed window parameters.

Each settings row describes one deployment of the windowing service: window
size, slide, lateness, empty-window strategy, group TTL, start time and whether
policy enforcement is on. Integers are decimal digits with an optional sign,
surrounding white space allowed. Checks run in order and the first failure is
the row's ``reason``; invalid rows get null parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("SKIP", "ZERO_FILL")
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def parse_int(s: Column) -> Column:
    """Signed decimal integer text -> bigint; null when malformed or out of range."""
    return F.when(s.rlike(_INTEGER), F.trim(s).try_cast("bigint"))


def validate_settings(settings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per settings row: setting_id, reason and the parsed parameters.

    Columns: setting_id, reason, size, slide, lateness, strategy, ttl,
    start_time, policy; then the columns of ``settings`` named in ``keep``.
    """
    size = parse_int(F.col("window_duration"))
    slide_raw = parse_int(F.col("slide_interval"))
    slide = F.when(F.col("slide_interval").isNull(), size).otherwise(slide_raw)
    lateness = parse_int(F.col("allowed_lateness"))
    strategy = F.upper(F.col("empty_window_strategy"))
    ttl_raw = F.col("group_ttl_seconds")
    ttl_unset = ttl_raw.isNull() | (ttl_raw == "")
    ttl = parse_int(ttl_raw)
    start_raw = F.col("start_time")
    start = parse_int(start_raw)
    staged = settings.select(
        "setting_id", size.alias("size"), slide.alias("slide"), lateness.alias("lateness"),
        strategy.alias("strategy"), ttl_unset.alias("ttl_unset"), ttl.alias("ttl"),
        start_raw.isNull().alias("start_unset"), start.alias("start_time"),
        (F.lower(F.col("policy_enabled")) == "true").alias("policy"),
        *keep,
    )
    c = F.col
    reason = (
        F.when(c("size").isNull() | (c("size") <= 0), F.lit("bad_duration"))
        .when(c("slide").isNull() | (c("slide") <= 0) | (c("slide") > c("size")), F.lit("bad_slide"))
        .when(c("lateness").isNull() | (c("lateness") < 0), F.lit("bad_lateness"))
        .when(c("strategy").isNull() | ~c("strategy").isin(*STRATEGIES), F.lit("bad_strategy"))
        .when(~c("ttl_unset") & c("ttl").isNull(), F.lit("bad_ttl"))
        .when(~c("start_unset") & (c("start_time").isNull() | (c("start_time") <= 0)), F.lit("bad_start"))
    )
    staged = staged.withColumn("reason", reason)
    ok = c("reason").isNull()
    return staged.select(
        "setting_id",
        "reason",
        *[F.when(ok, c(n)).alias(n) for n in ("size", "slide", "lateness", "strategy")],
        F.when(ok & ~c("ttl_unset"), c("ttl")).alias("ttl"),
        F.when(ok, c("start_time")).alias("start_time"),
        F.when(ok, F.coalesce(c("policy"), F.lit(False))).alias("policy"),
        *keep,
    )
