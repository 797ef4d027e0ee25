"""Metric value classification: which JSON values the statistics use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicestat.functions.json import kind_of_schema


def classified_bag(metrics: Column) -> Column:
    """map<string, struct<kind, v>>: every entry of a map<string, variant> with its JSON kind."""
    return F.transform_values(
        metrics,
        lambda _k, v: F.struct(kind_of_schema(F.schema_of_variant(v)).alias("kind"), v.alias("v")),
    )


def numeric_metrics(metrics: Column) -> Column:
    """map<string,double> of the numeric and boolean values (as 1.0 / 0.0) of a map<string, variant>; empty for null."""
    # Strings may hold digits; everything else that isn't a number or boolean gives no double.
    number = lambda _k, v: F.when(F.schema_of_variant(v) != "STRING", F.try_variant_get(v, "$", "double"))
    usable = F.map_filter(F.transform_values(metrics, number), lambda _k, v: v.isNotNull())
    return F.coalesce(usable, F.create_map().cast("map<string,double>"))
