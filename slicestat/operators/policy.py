"""Field policies applied to window results before publication.

A policy is a table of rules (rule_id, source_id, sink_id, action, effect,
scope, field, match_value, salt, priority, enabled, ...). The rules that bind a
publisher are the enabled ones for its (source, sink, action). Effects:

- ``deny`` (tags only): a window whose tag ``field`` equals ``match_value``
  exactly is blocked as a whole; judged on the original tag values.
- ``drop``: a metric is removed from the window; a tag becomes null.
- ``redact``: a tag becomes ``"[REDACTED]"``; a metric keeps its key with all
  five statistics null.
- ``hash`` (tags only): the tag becomes the lowercase hex SHA-256 of the UTF-8
  text ``salt + value`` (a null salt counts as '').

With several rules on one field, drop beats redact and redact beats hash. Bounds
and ``sample_count`` never change, and windows whose tags become equal stay
separate rows.

Rules are configuration, not data: the binding rules are read once on the
driver and compiled into Column
expressions, so the policy runs inside the same projection as the rest of the
job, with no join and no Python on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicestat.operators.stats import KEY, METRICS_TYPE, STATS_TYPE

# The publisher the service runs as, and where it writes.
DEFAULT_SOURCE = "data-processor"
DEFAULT_SINK = "kafka"
DEFAULT_ACTION = "write"

EFFECTS = ("deny", "drop", "hash", "redact")
SCOPES = ("tag", "metric")
REDACTED = "[REDACTED]"


class InvalidPolicy(ValueError):
    """A binding rule failed validation, so the job must not start."""


def rule_reason() -> Column:
    """The first failing check of a rule row, or null when the rule is valid."""
    effect, scope, fld = F.col("effect"), F.col("scope"), F.col("field")
    return (
        F.when(effect.isNull() | ~effect.isin(*EFFECTS), F.lit("unknown_effect"))
        .when(scope.isNull() | ~scope.isin(*SCOPES), F.lit("unknown_scope"))
        .when(fld.isNull() | (fld == ""), F.lit("missing_field"))
        .when((effect == "deny") & ((scope != "tag") | F.col("match_value").isNull()), F.lit("bad_deny"))
        .when((effect == "hash") & (scope == "metric"), F.lit("hash_on_metric"))
    )


def binds(source: str | Column, sink: str = DEFAULT_SINK, action: str = DEFAULT_ACTION) -> Column:
    """True for enabled rules of the given source, sink and action (exact text)."""
    src = source if isinstance(source, Column) else F.lit(source)
    return (
        F.coalesce(F.col("enabled"), F.lit(False))
        & (F.col("source_id") == src)
        & (F.col("sink_id") == F.lit(sink))
        & (F.col("action") == F.lit(action))
    )


def validate_policy_rules(rules: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Every rule with its first failing check and whether it binds ``source``.

    Columns: rule_id, valid, reason, applies.
    """
    return rules.select(
        "rule_id",
        rule_reason().alias("reason"),
        F.coalesce(binds(source), F.lit(False)).alias("applies"),
    ).select("rule_id", F.col("reason").isNull().alias("valid"), "reason", "applies")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    effect: str
    scope: str
    field: str
    match_value: str | None
    salt: str | None
    priority: int


@dataclass(frozen=True)
class Policy:
    """The valid binding rules of one publisher."""

    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def of(self, effect: str, scope: str | None = None) -> list[Rule]:
        return [r for r in self.rules if r.effect == effect and (scope is None or r.scope == scope)]

    @property
    def empty(self) -> bool:
        return not self.rules


def load_policy(rules: DataFrame, source: str = DEFAULT_SOURCE, sink: str = DEFAULT_SINK,
                action: str = DEFAULT_ACTION) -> Policy:
    """Read and validate the rules binding one publisher.

    Raises ``InvalidPolicy`` when any binding rule is invalid, before any data
    is processed.
    """
    bound = rules.where(binds(source, sink, action)).select("*", rule_reason().alias("reason"))
    rows = bound.collect()
    bad = sorted((r["rule_id"], r["reason"]) for r in rows if r["reason"] is not None)
    if bad:
        raise InvalidPolicy(f"invalid rules bind {source!r}: {bad}")
    ordered = sorted(rows, key=lambda r: (r["priority"] if r["priority"] is not None else 0, r["rule_id"]))
    return Policy(
        tuple(
            Rule(r["rule_id"], r["effect"], r["scope"], r["field"], r["match_value"], r["salt"],
                 r["priority"] if r["priority"] is not None else 0)
            for r in ordered
        )
    )


def _denied_by_tag(policy: Policy, key: list[str]) -> dict[str, list[Rule]]:
    """Deny rules by the key column they look at; rules on other tags block nothing."""
    return {name: rules for name in key if (rules := [r for r in policy.of("deny", "tag") if r.field == name])}


def deny_hits(policy: Policy, key: list[str] = KEY) -> Column:
    """array<bigint>: ids of the deny rules that block the row's window, ascending."""

    def matching(tag: Column, rules: list[Rule]) -> Column:
        listed = F.array(*[F.struct(F.lit(r.rule_id).cast("long").alias("id"), F.lit(r.match_value).alias("value")) for r in rules])
        return F.transform(F.filter(listed, lambda r: r["value"] == tag), lambda r: r["id"])

    hits = [matching(F.col(name), rules) for name, rules in _denied_by_tag(policy, key).items()]
    return F.sort_array(F.concat(F.array().cast("array<bigint>"), *hits))


def allowed(policy: Policy, key: list[str] = KEY) -> Column:
    """True when no deny rule blocks the row's window."""
    verdict = F.lit(True)
    for name, rules in _denied_by_tag(policy, key).items():
        verdict = verdict & ~F.coalesce(F.col(name).isin([r.match_value for r in rules]), F.lit(False))
    return verdict


def policy_gate(windows: DataFrame, policy: Policy, key: list[str] = KEY) -> DataFrame:
    """Windows (any shape carrying the key columns) that no deny rule blocks."""
    return windows.where(allowed(policy, key))


def denied_windows(windows: DataFrame, policy: Policy, key: list[str] = KEY) -> DataFrame:
    """Window-table rows blocked by at least one deny rule, with the blocking rule ids."""
    return (
        windows.select(*key, "window_start", "window_end", "sample_count", deny_hits(policy, key).alias("rule_ids"))
        .where(F.size("rule_ids") > 0)
    )


def _tag_expr(name: str, policy: Policy, effects: tuple[str, ...]) -> Column:
    """Tag column after the drop, redact and hash rules among ``effects``."""
    col = F.col(name)
    if "drop" in effects and any(r.field == name for r in policy.of("drop", "tag")):
        return F.lit(None).cast("string")
    if "redact" in effects and any(r.field == name for r in policy.of("redact", "tag")):
        return F.when(col.isNotNull(), F.lit(REDACTED))
    if "hash" in effects:
        hashes = [r for r in policy.of("hash", "tag") if r.field == name]
        if hashes:
            salt = hashes[0].salt or ""
            return F.sha2(F.concat(F.lit(salt), col), 256)
    return col


def _metrics_expr(policy: Policy, effects: tuple[str, ...], metrics: Column) -> Column:
    """metrics map after metric drop and redact rules among ``effects``."""
    dropped = [r.field for r in policy.of("drop", "metric")] if "drop" in effects else []
    redacted = [r.field for r in policy.of("redact", "metric")] if "redact" in effects else []
    redacted = [m for m in redacted if m not in dropped]
    out = metrics
    if dropped:
        out = F.map_filter(out, lambda k, _v: ~k.isin(*dropped))
    if redacted:
        null_stats = F.struct(*[F.lit(None)] * len(STATS_TYPE)).cast(STATS_TYPE)
        out = F.transform_values(out, lambda k, v: F.when(k.isin(*redacted), null_stats).otherwise(v))
    return out.cast(METRICS_TYPE)


def transform_fields(
    windows: DataFrame, policy: Policy, effects: tuple[str, ...] = ("drop", "redact", "hash"), key: list[str] = KEY
) -> DataFrame:
    """Apply the field rules among ``effects`` to a window table (no gating)."""
    cols = []
    for c in windows.columns:
        if c in key:
            cols.append(_tag_expr(c, policy, effects).alias(c))
        elif c == "metrics":
            cols.append(_metrics_expr(policy, effects, F.col("metrics")).alias("metrics"))
        else:
            cols.append(F.col(c))
    return windows.select(*cols)


def policy_apply(windows: DataFrame, policy: Policy, key: list[str] = KEY) -> DataFrame:
    """Gate on original tags, then drop, redact and hash fields of a window table."""
    if policy.empty:
        return windows
    return transform_fields(policy_gate(windows, policy, key), policy, key=key)


def binding_rules(rules: DataFrame) -> DataFrame:
    """Enabled rules of every source for the default sink and action, with their first failing check."""
    return rules.where(binds(F.col("source_id"))).withColumn("reason", rule_reason())


def invalid_sources(rules: DataFrame) -> DataFrame:
    """Each source_id that an invalid rule binds."""
    return binding_rules(rules).where(F.col("reason").isNotNull()).select("source_id").distinct()


def apply_by_source(windows: DataFrame, rules: DataFrame, source: str, key: list[str] = KEY) -> DataFrame:
    """``policy_apply`` where each window names its own policy in column ``source``; null means none.

    Rules stay a table: deny rules are anti-joined by tag value, so their number doesn't matter,
    and the few field rules of a source are joined as arrays.
    """
    bound = binding_rules(rules).where(F.col("reason").isNull())
    for name in key:
        denied = bound.where((F.col("effect") == "deny") & (F.col("field") == name)).select(
            F.col("source_id").alias(source), F.col("match_value").alias(name))
        windows = windows.join(denied, [source, name], "left_anti")

    order = F.struct(F.coalesce("priority", F.lit(0)), "rule_id", "field", F.coalesce("salt", F.lit("")).alias("salt"))
    of = lambda effect, scope, value: F.when((F.col("effect") == effect) & (F.col("scope") == scope), value)
    lists = {(e, s): f"{e}_{s}" for e in ("drop", "redact") for s in SCOPES}
    fields = bound.where("effect != 'deny'").groupBy(F.col("source_id").alias(source)).agg(
        *[F.collect_set(of(e, s, F.col("field"))).alias(name) for (e, s), name in lists.items()],
        F.sort_array(F.collect_list(of("hash", "tag", order))).alias("hashes"))
    ruled = windows.join(fields, source, "left")
    listed = lambda name, value: F.coalesce(F.array_contains(name, value), F.lit(False))

    def tag(name: str) -> Column:
        salt = F.get(F.filter("hashes", lambda r: r["field"] == name), F.lit(0))["salt"]
        return (
            F.when(listed("drop_tag", name), F.lit(None))
            .when(listed("redact_tag", name), F.when(F.col(name).isNotNull(), F.lit(REDACTED)))
            .when(salt.isNotNull(), F.sha2(F.concat(salt, F.col(name)), 256))
            .otherwise(F.col(name)))

    null_stats = F.struct(*[F.lit(None)] * len(STATS_TYPE)).cast(STATS_TYPE)
    kept = F.map_filter("metrics", lambda k, _v: ~listed("drop_metric", k))
    masked = F.transform_values(kept, lambda k, v: F.when(listed("redact_metric", k), null_stats).otherwise(v))
    changed = {name: tag(name) for name in key} | {"metrics": masked.cast(METRICS_TYPE)}
    return ruled.select(*[changed.get(c, F.col(c)).alias(c) for c in windows.columns])


def apply_in_force(windows: DataFrame, rules: DataFrame, source: str = DEFAULT_SOURCE, key: list[str] = KEY) -> DataFrame:
    """``policy_apply`` where each window is judged by the rules in force when it ends.

    ``rules`` has a column ``in_force_from`` (timestamp) beside those of a policy. The times at which rules come into
    force part the windows into periods, and each period has a policy of its own. Raises ``InvalidPolicy`` as soon
    as an invalid rule would judge a window.
    """
    since = F.ceil(F.unix_micros("in_force_from") / 1_000_000)
    bound = rules.where(binds(source)).withColumn("since", since)
    latest = windows.agg(F.max("window_end")).scalar()
    wrong = bound.withColumn("reason", rule_reason()).where(F.col("reason").isNotNull() & (F.col("since") <= latest))
    if found := wrong.select("rule_id", "reason").orderBy("rule_id").limit(10).collect():
        raise InvalidPolicy(f"invalid rules are in force for {source!r}: {[tuple(r) for r in found]}")
    changes = F.coalesce(bound.agg(F.collect_set("since")).scalar(), F.array().cast("array<bigint>"))
    begun = F.array_max(F.filter("changes", lambda c: c <= F.col("window_end"))).cast("string")
    later = F.transform(F.filter("changes", lambda c: c >= F.col("since")), lambda c: c.cast("string"))
    windows = windows.withColumn("changes", changes).withColumn("period", begun).drop("changes")
    by_period = bound.withColumn("changes", changes).withColumn("source_id", F.explode(later))
    return apply_by_source(windows, by_period, "period", key).drop("period")
