"""The output topic as landed: decoding published window messages and auditing repeats.

Each message ``value`` is a JSON window result
``{"tags": {...}, "window_start", "window_end", "window_duration_seconds",
"sample_count", "metrics": {name: {"mean", "min", "max", "std", "count"}}}``.
Delivery is at-least-once, so a window can appear several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicestat.functions.json import as_text, decode_json, is_object
from slicestat.operators.policy import REDACTED
from slicestat.operators.stats import KEY, STAT_FIELDS

WINDOW_KEY = KEY + ["window_start", "window_end", "window_duration_seconds"]
# A tag that a policy hashed: SHA-256 in lowercase hex.
DIGEST = r"\A[0-9a-f]{64}\z"
FLAT_COLUMNS = ["msg_id", "kafka_ts"] + WINDOW_KEY + ["sample_count", "metric"] + STAT_FIELDS


def window_messages(published: DataFrame) -> DataFrame:
    """One row per published message that is a JSON object, with its window key.

    Columns: msg_id, kafka_ts, kafka_partition, kafka_offset, the window key,
    sample_count and ``doc`` (the parsed message as a variant).
    """
    doc = decode_json(F.col("value"))
    parsed = published.select("msg_id", "kafka_ts", "kafka_partition", "kafka_offset", doc.alias("doc"))
    parsed = parsed.where(is_object(F.col("doc")))
    d = F.col("doc")
    return parsed.select(
        "msg_id",
        "kafka_ts",
        "kafka_partition",
        "kafka_offset",
        *[as_text(d, f"$.tags.{k}").alias(k) for k in KEY],
        F.try_variant_get(d, "$.window_start", "bigint").alias("window_start"),
        F.try_variant_get(d, "$.window_end", "bigint").alias("window_end"),
        F.try_variant_get(d, "$.window_duration_seconds", "bigint").alias("window_duration_seconds"),
        F.try_variant_get(d, "$.sample_count", "bigint").alias("sample_count"),
        "doc",
    )


def flatten_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Window messages -> one row per metric entry, plus ``keep``; an empty metrics object gives one null row."""
    metrics = F.try_variant_get(F.col("doc"), "$.metrics", "map<string,variant>")
    exploded = messages.select(
        "msg_id", "kafka_ts", *WINDOW_KEY, "sample_count", *keep, F.explode_outer(metrics).alias("metric", "s")
    )
    s = F.col("s")
    return exploded.select(
        "msg_id",
        "kafka_ts",
        *WINDOW_KEY,
        "sample_count",
        "metric",
        *[F.try_variant_get(s, f"$.{f}", "double").alias(f) for f in ("mean", "min", "max", "std")],
        F.try_variant_get(s, "$.count", "bigint").alias("count"),
        *keep,
    )


def consume_published_windows(published: DataFrame) -> DataFrame:
    """Every published window message as flat per-metric rows, re-sent copies included."""
    return flatten_messages(window_messages(published))


def latest_messages(messages: DataFrame) -> DataFrame:
    """The last delivered message of each window key.

    Order: greatest kafka_ts, then kafka_partition, then kafka_offset. Done as
    one aggregate with ``max_by`` (partial before the shuffle), not a sort of
    every copy; null tags group together.
    """
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    payload = F.struct("msg_id", "kafka_ts", "sample_count", "doc")
    latest = messages.groupBy(*WINDOW_KEY).agg(F.max_by(payload, order).alias("m"))
    return latest.select(
        F.col("m.msg_id").alias("msg_id"),
        F.col("m.kafka_ts").alias("kafka_ts"),
        *WINDOW_KEY,
        F.col("m.sample_count").alias("sample_count"),
        F.col("m.doc").alias("doc"),
    )


def latest_published_windows(published: DataFrame) -> DataFrame:
    """Flat rows of the last delivered copy of each window."""
    return flatten_messages(latest_messages(window_messages(published)))


_TOKEN = r'"(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def canonical_json(doc: Column) -> Column:
    """JSON text of a variant that is the same for equal values, such as 10, 10.0 and 1e1.

    The variant form orders object keys; numbers are written both as double and as decimal, since
    either alone is inexact for some.
    """
    def plain(token: Column) -> Column:
        parts = [(token.try_cast("double") + 0.0).cast("string"), token.try_cast("decimal(38,18)").cast("string")]
        return F.when(token.rlike("^-?[0-9]"), F.concat_ws("|", *parts)).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(F.to_json(doc), F.lit(_TOKEN), F.lit(0)), plain), "")


def conflicting_published_windows(published: DataFrame) -> DataFrame:
    """Window keys delivered more than once, with how many distinct contents the copies hold.

    Contents are compared as JSON values: key order, spacing and the form of numbers do not matter.
    """
    messages = window_messages(published)
    return (
        messages.groupBy(*WINDOW_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(canonical_json(F.col("doc"))).alias("variants"),
            F.min("sample_count").alias("min_sample_count"),
            F.max("sample_count").alias("max_sample_count"),
        )
        .where(F.col("copies") > 1)
    )


def rollup_published_windows(published: DataFrame, size: int, into: int) -> DataFrame:
    """Windows of ``size`` seconds, each as last delivered, merged into windows of ``into`` seconds.

    One row per group, window and metric; ``windows`` counts the merged ones. Standard deviations
    are merged from counts, means and deviations about the common mean. A metric without any value
    has count 0, and a window without metrics gives one row with nulls.
    """
    messages = latest_messages(window_messages(published)).where(F.col("window_duration_seconds") == size)
    end = F.col("window_end") + F.pmod(-F.col("window_end"), F.lit(into))
    # An entry without a name stands for the window itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    metrics = F.map_entries(F.try_variant_get(F.col("doc"), "$.metrics", "map<string,variant>"))
    entries = messages.select(
        *KEY, end.alias("end"), "sample_count", F.inline(F.coalesce(F.concat(itself, metrics), itself)))
    number = lambda f: F.try_variant_get("value", f"$.{f}", "double").alias(f)
    count = F.try_variant_get("value", "$.count", "bigint")
    part = F.struct(count.alias("n"), *[number(f) for f in ("mean", "min", "max", "std")])
    merged = entries.groupBy(*KEY, "end", F.col("key").alias("metric")).agg(
        F.count(F.lit(1)).alias("windows"), F.sum("sample_count").alias("sample_count"),
        # At most one part for each second of the larger window.
        F.collect_list(F.when(count > 0, part)).alias("parts"))
    total = lambda of: F.aggregate("parts", F.lit(0.0), lambda a, p: a + of(p))
    n = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["n"])
    merged = merged.withColumn("count", n).withColumn(
        "mean", F.when(F.col("count") > 0, total(lambda p: p["n"] * p["mean"]) / F.col("count")))
    squares = total(lambda p: (p["n"] - 1) * F.pow(F.coalesce(p["std"], F.lit(0.0)), 2) + p["n"] * F.pow(p["mean"] - F.col("mean"), 2))
    std = F.when(F.col("count") == 1, F.lit(0.0)).when(F.col("count") > 1, F.sqrt(squares / (F.col("count") - 1)))
    stats = F.struct("metric", "mean", F.array_min("parts.min").alias("min"), F.array_max("parts.max").alias("max"),
                     std.alias("std"), "count")
    of_window = lambda c: F.max(F.when(F.col("metric").isNull(), F.col(c))).alias(c)
    nested = merged.groupBy(*KEY, "end").agg(
        of_window("windows"), of_window("sample_count"), F.collect_list(F.when(F.col("metric").isNotNull(), stats)).alias("metrics"))
    return nested.select("*", F.explode_outer("metrics").alias("m")).select(
        *KEY, F.greatest(F.col("end") - into, F.lit(0)).alias("window_start"), F.col("end").alias("window_end"),
        F.lit(into).cast("long").alias("window_duration_seconds"), "windows", "sample_count",
        "m.metric", *[F.col("m")[f].alias(f) for f in STAT_FIELDS])


def policy_breaches(published: DataFrame, rules: DataFrame, size: int) -> DataFrame:
    """Published windows of ``size`` seconds that break a rule: one row per message and rule.

    ``rules`` are the valid rules in force. A denied tag value, a dropped field that is present, a
    redacted field that still shows a value and a hashed tag that is no SHA-256 digest are breaches.
    Where rules name the same field, drop beats redact and redact beats hash.
    """
    doc = F.col("doc")
    messages = window_messages(published).where(F.col("window_duration_seconds") == size)
    named = lambda path: F.try_variant_get(doc, path, "map<string,variant>")
    tags = messages.select("msg_id", "kafka_ts", F.lit("tag").alias("scope"), F.explode(named("$.tags")).alias("field", "v"))
    tags = tags.select("msg_id", "kafka_ts", "scope", "field", as_text(F.col("v"), "$").alias("value")).where("value IS NOT NULL")
    shown = F.coalesce(*[as_text(F.col("v"), f"$.{f}") for f in STAT_FIELDS])
    metrics = messages.select(
        "msg_id", "kafka_ts", F.lit("metric").alias("scope"), F.explode(named("$.metrics")).alias("field", "v")
    ).select("msg_id", "kafka_ts", "scope", "field", shown.alias("value"))

    columns = ["msg_id", "rule_id", "kafka_ts", "effect", "scope", "field"]
    deny = rules.where("effect = 'deny'").select("rule_id", "effect", "scope", "field", F.col("match_value").alias("value"))
    denied = tags.join(deny, ["scope", "field", "value"]).select(*columns)
    strength = F.array_position(F.array(*map(F.lit, ("drop", "redact", "hash"))), F.col("effect"))
    strongest = F.rank().over(Window.partitionBy("scope", "field").orderBy(strength))
    others = rules.where("effect != 'deny'").select("rule_id", "effect", "scope", "field", strongest.alias("place")).where("place = 1")
    value = F.col("value")
    broken = (
        F.when(F.col("effect") == "drop", F.lit(True))
        .when(F.col("effect") == "redact", value.isNotNull() & ((F.col("scope") == "metric") | (value != REDACTED)))
        .otherwise(~value.rlike(DIGEST)))
    return tags.unionByName(metrics).join(others, ["scope", "field"]).where(broken).select(*columns).unionByName(denied)


CURRENT_KEY = KEY + ["window_duration_seconds", "metric"]


def current_metrics(published: DataFrame) -> DataFrame:
    """The statistics of every metric of every group in the newest window that has values for it.

    Works on batches and streams alike; on a stream the state is one row per group and metric.
    Among copies of a window the last delivered one counts.
    """
    order = ["window_end", "kafka_ts", "kafka_partition", "kafka_offset"]
    valued = flatten_messages(window_messages(published), keep=("kafka_partition", "kafka_offset")).where(F.col("count") > 0)
    row = F.struct("window_start", "window_end", "sample_count", *STAT_FIELDS)
    newest = valued.groupBy(*CURRENT_KEY).agg(F.max_by(row, F.struct(*order)).alias("newest"))
    return newest.select(*CURRENT_KEY, "newest.*")


DRIFT_STATS = ["sample_count", "mean", "min", "max", "std", "count"]


def comparable(published_flat: DataFrame, recomputed_flat: DataFrame, size: int) -> DataFrame:
    """Published rows that the input can give again: windows of ``size`` seconds within its span.

    Filled windows and windows with a tag that a policy removed, masked or hashed are left out.
    """
    span = recomputed_flat.agg(F.struct(F.min("window_end").alias("first"), F.max("window_end").alias("last"))).scalar()
    own = F.lit(True)
    for tag in KEY:
        own = own & F.col(tag).isNotNull() & (F.col(tag) != REDACTED) & ~F.col(tag).rlike(DIGEST)
    within = F.col("window_end").between(span["first"], span["last"])
    return published_flat.where((F.col("window_duration_seconds") == size) & (F.col("sample_count") > 0) & own & within)


def window_drift(published_flat: DataFrame, recomputed_flat: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare published windows with windows recomputed from the input, per window and metric.

    Both sides are flat per-metric rows (``published_flat`` deduplicated and ``comparable``). Rows
    are matched on the window key and metric with null-safe equality, through a full outer join
    shuffled on the key. ``status`` is 'same', 'differs' (a statistic or sample_count disagrees
    beyond ``rel_tol``), 'only_published' or 'only_recomputed'. A metric published without a count
    was masked, so only its sample_count is compared.
    """
    keys = WINDOW_KEY + ["metric"]
    p = published_flat.select(*keys, *[F.col(c).alias(f"published_{c}") for c in DRIFT_STATS]).alias("p")
    r = recomputed_flat.select(*keys, *[F.col(c).alias(f"recomputed_{c}") for c in DRIFT_STATS]).alias("r")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = p.join(r, cond, "full_outer")
    present_p = F.col("published_sample_count").isNotNull()
    present_r = F.col("recomputed_sample_count").isNotNull()

    def differs(c: str) -> Column:
        a, b = F.col(f"published_{c}"), F.col(f"recomputed_{c}")
        close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))

    any_diff = differs(DRIFT_STATS[0])
    for c in DRIFT_STATS[1:]:
        any_diff = any_diff | (F.col("published_count").isNotNull() & differs(c))
    status = (
        F.when(present_p & ~present_r, F.lit("only_published"))
        .when(present_r & ~present_p, F.lit("only_recomputed"))
        .when(any_diff, F.lit("differs"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        *[F.coalesce(f"p.{k}", f"r.{k}").alias(k) for k in keys],
        *[F.col(f"published_{c}") for c in DRIFT_STATS],
        *[F.col(f"recomputed_{c}") for c in DRIFT_STATS],
        status.alias("status"),
    )
