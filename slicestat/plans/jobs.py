"""Named jobs over a folder of landed tables.

Each function takes a SparkSession and ``tables``, a folder holding
``slice_messages.parquet`` (the raw input topic), ``published_windows.parquet``
(the output topic), ``policy_rules.parquet`` and ``processor_settings.parquet``,
and returns the job's result as a DataFrame. The ``run_*`` functions also write
their results where a deployment would.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicestat.config import configure, run_folder
from slicestat.operators import alerts, context, gaps, lateness, percentiles, policy, sessions, stats, totals
from slicestat.operators.stats import KEY, LONG_COLUMNS, flatten, window_table
from slicestat.operators.windows import WindowSpec
from slicestat.plans import daily_load, deployments, history, settings
from slicestat.plans.tables import materialise, stored
from slicestat.sources import messages as msgs
from slicestat.sources import published as pub
from slicestat.sources import records as recs
from slicestat.streaming import clocked, handovers, service, versions

# Window sizes of the standard reports, in seconds.
MINUTE, FIVE_MINUTES, HOUR, DAY = 60, 300, 3600, 86400
# Group TTL of the fill reports, and the service's default and deployed lateness.
TTL = 3600
LATENESS, DEPLOYED_LATENESS, FIVE_MINUTE_LATENESS = 10, 20, 30


def _path(tables: str, name: str) -> str:
    return os.path.join(tables, f"{name}.parquet")


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return msgs.read_messages(spark, _path(tables, "slice_messages"))


def records(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return recs.valid_records(messages(spark, tables), keep)


def rules(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(_path(tables, "policy_rules"))


def published(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(_path(tables, "published_windows"))


def deployment_settings(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(_path(tables, "processor_settings"))


# ---- ingest -------------------------------------------------------------------------------


def valid_records(spark, tables):
    """Validated slice records: the normalised input of every windowing job."""
    return records(spark, tables)


def decode_messages(spark, tables):
    """Messages that decode as UTF-8 JSON, with the kind of value they hold."""
    return msgs.decode_messages(messages(spark, tables))


def flatten_envelope(spark, tables):
    """Candidate records: array elements, or the whole decoded value."""
    return msgs.flatten_envelope(messages(spark, tables))


def rejected_records(spark, tables):
    """Malformed messages and invalid records with the first failing reason."""
    return recs.rejected_records(messages(spark, tables))


def rejection_counts(spark, tables):
    """Rejected rows per reason."""
    return recs.rejection_counts(recs.rejected_records(messages(spark, tables)))


def require_tags(spark, tables):
    """Object candidates carrying both required tags."""
    return recs.require_tags(messages(spark, tables))


def slice_key(spark, tables):
    """The four-part group key of every valid record."""
    return recs.slice_keys(records(spark, tables))


def event_time(spark, tables):
    """Timestamp kind and normalised event time of every object candidate."""
    return recs.event_times(messages(spark, tables))


def numeric_metrics(spark, tables):
    """Every metric entry of valid records, classified, with its usable double value."""
    return recs.metric_values(messages(spark, tables)).drop("event")


def unpivot_metrics(spark, tables):
    """One row per numeric metric value of each valid record."""
    return recs.unpivot_metrics(records(spark, tables))


def skipped_metric_values(spark, tables):
    """Non-numeric metric values per event, metric and kind."""
    return recs.skipped_metric_values(recs.metric_values(messages(spark, tables)))


def group_by_slice(spark, tables):
    """Per slice group: records, records with metrics, first and last event time."""
    return recs.slice_profiles(records(spark, tables))


# ---- window statistics ----------------------------------------------------------------------


def windows_of(spark, tables, spec: WindowSpec) -> DataFrame:
    return window_table(records(spark, tables), spec)


def tumbling_windows(spark, tables):
    """Per-minute slice statistics."""
    return flatten(windows_of(spark, tables, WindowSpec(MINUTE)))


def hourly_slice_windows(spark, tables):
    """Hourly slice statistics."""
    return flatten(windows_of(spark, tables, WindowSpec(HOUR)))


def daily_slice_windows(spark, tables):
    """Daily (UTC) slice statistics."""
    return flatten(windows_of(spark, tables, WindowSpec(DAY)))


def skip_empty(spark, tables):
    """Five-minute slice statistics; empty windows emit nothing."""
    return flatten(windows_of(spark, tables, WindowSpec(FIVE_MINUTES)))


def _hourly_stat(stat: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark, tables):
        return stats.metric_column(hourly_slice_windows(spark, tables), stat)

    job.__name__ = f"metric_{stat}"
    job.__doc__ = f"Hourly {stat} of each numeric metric per slice group."
    return job


metric_mean = _hourly_stat("mean")
metric_min = _hourly_stat("min")
metric_max = _hourly_stat("max")
metric_std = _hourly_stat("std")
metric_count = _hourly_stat("count")


def sample_count(spark, tables):
    """Records per slice group and hour, with or without metrics."""
    w = windows_of(spark, tables, WindowSpec(HOUR))
    return w.select(*KEY, "window_start", "window_end", "sample_count")


def nest_metrics(spark, tables):
    """Hourly per-metric statistics nested into one map per window."""
    w = windows_of(spark, tables, WindowSpec(HOUR))
    return w.select(*KEY, "window_start", "window_end", "metrics")


def population_std(spark, tables):
    """Population standard deviation per slice, minute and metric."""
    return stats.population_std(records(spark, tables), WindowSpec(MINUTE))


def sliding_windows(spark, tables):
    """Five-minute windows sliding every minute."""
    return flatten(windows_of(spark, tables, WindowSpec(FIVE_MINUTES, MINUTE)))


def uneven_sliding_windows(spark, tables):
    """25-second windows sliding every 10 seconds."""
    return flatten(windows_of(spark, tables, WindowSpec(25, 10)))


def long_sliding_windows(spark, tables):
    """One-hour windows sliding every minute."""
    return flatten(windows_of(spark, tables, WindowSpec(HOUR, MINUTE)))


# Origin and shape of the aligned-window report: the grid a service started at that instant uses.
ALIGNED_ORIGIN, ALIGNED_SIZE, ALIGNED_SLIDE = 1772416830, 600, 240


def aligned_windows(spark, tables):
    """Ten-minute windows every four minutes, ending on a grid from a chosen origin."""
    return flatten(windows_of(spark, tables, WindowSpec(ALIGNED_SIZE, ALIGNED_SLIDE, ALIGNED_ORIGIN)))


# The instant of the close report: 2026-03-03T00:00:00Z.
CLOSE_AS_OF = 1772496000


def close_windows(spark, tables):
    """Per-minute windows complete as of a given instant."""
    return flatten(stats.closed_windows(records(spark, tables), WindowSpec(MINUTE), CLOSE_AS_OF))


def multi_resolution_windows(spark, tables):
    """Per-minute and five-minute statistics from one decode of the input, as written to their own outputs."""
    folder = run_folder(spark, "resolutions")
    run_multi_resolution(spark, tables, folder)
    return flatten(service.parse_windows(spark.read.parquet(folder)))


def run_multi_resolution(spark, tables, out_dir: str, sizes: tuple[int, ...] = (MINUTE, FIVE_MINUTES)) -> None:
    """Decode once, then write each resolution's windows as JSON messages to ``out_dir/size=<s>``; fails if it exists."""
    decoded = stored(records(spark, tables))
    for s in sizes:
        stats.encode_windows(window_table(decoded, WindowSpec(s))).write.parquet(os.path.join(out_dir, f"size={s}"))


def metric_percentiles(spark, tables):
    """Median, 95th and 99th percentile of each metric per slice group, hour and day, from summaries of minutes."""
    minutes = stored(percentiles.metric_summaries(records(spark, tables), MINUTE))
    hours, days = (percentiles.percentiles(percentiles.merged_summaries(minutes, size), size) for size in (HOUR, DAY))
    return hours.unionByName(days)


def slice_totals(spark, tables):
    """Daily statistics for every combination of slice tags, from a single group up to the whole network."""
    return flatten(totals.slice_totals(records(spark, tables), WindowSpec(DAY)))


def busiest_slices(spark, tables):
    """The ten slices that report most in each hour, with their share of all records."""
    return totals.busiest_slices(records(spark, tables), WindowSpec(HOUR), 10)


def qos_with_load(spark, tables):
    """Each quality-of-service report beside the latest known load of its slice at that time."""
    value = lambda name: F.try_element_at("metrics", F.lit(name))
    quality, load = value("qos_flow_retain_pct"), value("gnb_load_pct")
    wanted = ((F.col("event") == "QOS_SUSTAINABILITY") & quality.isNotNull()) | ((F.col("event") == "NETWORK_PERFORMANCE") & load.isNotNull())
    found = stored(records(spark, tables).where(wanted).select(
        *recs.RECORD_ID, *sessions.SLICE, "event", "event_time", quality.alias("qos_flow_retain_pct"), load.alias("gnb_load_pct")))
    reports = found.where("event = 'NETWORK_PERFORMANCE'")
    qos = found.where("event = 'QOS_SUSTAINABILITY'").select("msg_id", "record_index", *sessions.SLICE, "event_time", "qos_flow_retain_pct")
    joined = context.latest_before(
        qos, reports, sessions.SLICE, ["kafka_partition", "kafka_offset", "msg_id", "record_index"],
        F.struct(F.col("event_time").alias("load_time"), "gnb_load_pct"))
    return joined.select(*qos.columns, "latest.load_time", "latest.gnb_load_pct")


#: Alerts compare an hour with this many seconds before it.
ALERT_REACH = DAY


def slice_metric_alerts(spark, tables):
    """Hours in which a metric of a slice group leaves the level of the 24 hours before."""
    return alerts.level_alerts(hourly_slice_windows(spark, tables), HOUR, ALERT_REACH)


# ---- window shapes ----------------------------------------------------------------------------


def window_record(spark, tables):
    """Per-minute windows as the service publishes them."""
    return stats.window_records(windows_of(spark, tables, WindowSpec(MINUTE)))


def window_digest(spark, tables):
    """Per-minute window summaries for operators."""
    return stats.window_digest(windows_of(spark, tables, WindowSpec(MINUTE)))


def encode_windows(spark, tables):
    """Per-minute windows serialised as JSON messages."""
    return stats.encode_windows(windows_of(spark, tables, WindowSpec(MINUTE)))


# ---- empty windows ---------------------------------------------------------------------------


def zero_fill_windows(spark, tables):
    """Per-minute windows with every gap of a known group filled."""
    return flatten(gaps.zero_fill(materialise(windows_of(spark, tables, WindowSpec(MINUTE))), WindowSpec(MINUTE)))


def empty_windows(spark, tables):
    """Only the gap windows zero-fill adds."""
    spec = WindowSpec(MINUTE)
    w = materialise(windows_of(spark, tables, spec))
    return flatten(gaps.filled_rows(gaps.gap_windows(w, spec, gaps.largest_end(w))))


def carry_metric_names(spark, tables):
    """Each filled window with the metric names it inherits."""
    spec = WindowSpec(MINUTE)
    w = materialise(windows_of(spark, tables, spec))
    g = gaps.gap_windows(w, spec, gaps.largest_end(w))
    return g.select(*KEY, "window_start", "window_end", "source_window_end", "metric_names")


def group_ttl_fill(spark, tables):
    """Per-minute zero-fill that stops after an hour of silence."""
    spec = WindowSpec(MINUTE)
    return flatten(gaps.zero_fill(materialise(windows_of(spark, tables, spec)), spec, ttl=TTL))


def expired_groups(spark, tables):
    """When each slice group went silent beyond the TTL, and when it came back."""
    return gaps.expired_groups(records(spark, tables), TTL)


def sliding_zero_fill_windows(spark, tables):
    """Zero-fill over five-minute windows sliding every minute."""
    spec = WindowSpec(FIVE_MINUTES, MINUTE)
    return flatten(gaps.zero_fill(materialise(windows_of(spark, tables, spec)), spec))


def custom_empty_strategy(spark, tables):
    """Per-minute windows where a user strategy decides what gaps emit.

    The strategy used here keeps carried metric names only for gaps of
    ``PERF_DATA`` groups and emits a bare zero-count row for other groups.
    """
    spec = WindowSpec(MINUTE)
    return flatten(gaps.custom_fill(materialise(windows_of(spark, tables, spec)), spec, gaps.perf_data_fill))


# ---- policy ------------------------------------------------------------------------------------


def validate_policy_rules(spark, tables):
    """Every policy rule checked, and whether it binds the default publisher."""
    return policy.validate_policy_rules(rules(spark, tables))


def default_policy(spark, tables) -> policy.Policy:
    return policy.load_policy(rules(spark, tables))


def policy_apply(spark, tables):
    """Per-minute windows after the publisher's policy."""
    p = default_policy(spark, tables)
    return flatten(policy.policy_apply(windows_of(spark, tables, WindowSpec(MINUTE)), p))


def policy_apply_300s(spark, tables):
    """Five-minute windows after their own deployment's policy; fails while an invalid rule binds it."""
    p = policy.load_policy(rules(spark, tables), source="data-processor-300s")
    return flatten(policy.policy_apply(windows_of(spark, tables, WindowSpec(FIVE_MINUTES)), p))


def policy_gate(spark, tables):
    """Per-minute windows that no deny rule blocks."""
    p = default_policy(spark, tables)
    return flatten(policy.policy_gate(windows_of(spark, tables, WindowSpec(MINUTE)), p))


def denied_windows(spark, tables):
    """Per-minute windows blocked by deny rules, with the blocking rule ids."""
    p = default_policy(spark, tables)
    return policy.denied_windows(windows_of(spark, tables, WindowSpec(MINUTE)), p)


def policy_filter_fields(spark, tables):
    """Per-minute windows after the publisher's drop rules."""
    p = default_policy(spark, tables)
    return flatten(policy.transform_fields(windows_of(spark, tables, WindowSpec(MINUTE)), p, ("drop",)))


def policy_hash(spark, tables):
    """Per-minute windows with the hash rules' tags pseudonymised."""
    p = default_policy(spark, tables)
    return flatten(policy.transform_fields(windows_of(spark, tables, WindowSpec(MINUTE)), p, ("hash",)))


def policy_redact(spark, tables):
    """Per-minute windows with the redact rules' fields masked."""
    p = default_policy(spark, tables)
    return flatten(policy.transform_fields(windows_of(spark, tables, WindowSpec(MINUTE)), p, ("redact",)))


def zero_fill_policy_windows(spark, tables):
    """Zero-filled per-minute windows after the publisher's policy."""
    p = default_policy(spark, tables)
    spec = WindowSpec(MINUTE)
    return flatten(policy.policy_apply(gaps.zero_fill(materialise(windows_of(spark, tables, spec)), spec), p))


# ---- deployments -----------------------------------------------------------------------------


def validate_settings(spark, tables):
    """Deployment settings parsed into typed window parameters, or rejected with a reason."""
    return settings.validate_settings(deployment_settings(spark, tables))


def configured_windows(spark, tables):
    """Batch windows of every valid deployment setting, as written to the setting's own output."""
    folder = run_folder(spark, "configured")
    run_configured(spark, tables, folder)
    written = spark.read.schema(CONFIGURED_SCHEMA).parquet(os.path.join(folder, "windows"))
    return flatten(service.parse_windows(written, keep=("setting_id",)), extra=("setting_id",)).select(
        "setting_id", *LONG_COLUMNS)


CONFIGURED_SCHEMA = ", ".join(f"{c} string" for c in (*KEY, "value")) + ", setting_id bigint"


def run_configured(spark, tables, out_dir: str) -> DataFrame:
    """Write each valid setting's windows as JSON to ``out_dir/windows/setting_id=<id>``.

    Returns the settings that produced nothing, with a reason, which are also written to
    ``out_dir/refused``: the first failed check of an invalid row, or ``invalid_policy``
    when the setting enables a policy with an invalid rule. Fails if the outputs exist.
    """
    rules_df = rules(spark, tables)
    checked = deployments.checked_settings(deployment_settings(spark, tables), rules_df)
    refused = os.path.join(out_dir, "refused")
    checked.where(F.col("reason").isNotNull()).select("setting_id", "reason").write.parquet(refused)
    windows = deployments.deployment_windows(records(spark, tables), checked, rules_df)
    encoded = windows.select("setting_id", *KEY, stats.encode_json(windows).alias("value"))
    encoded.hint("rebalance", "setting_id").write.partitionBy("setting_id").parquet(os.path.join(out_dir, "windows"))
    return spark.read.parquet(refused)


# ---- backfill ----------------------------------------------------------------------------------

# Start of the standard backfill: 2026-03-02T02:00:00Z, also the grid origin.
BACKFILL_START = 1772416800


def check_start(start) -> int:
    if isinstance(start, bool) or not isinstance(start, int) or start <= 0:
        raise ValueError(f"start time must be a positive integer epoch second, got {start!r}")
    return start


def backfill_windows(decoded: DataFrame, start: int, size: int = MINUTE) -> DataFrame:
    """Window table of every window from ``start`` on; the grid starts at ``start``."""
    start = check_start(start)
    rows = decoded.where(F.col("event_time") >= F.timestamp_seconds(F.lit(start)))
    return window_table(rows, WindowSpec(size, origin=start))


def backfill_slice_windows(spark, tables):
    """Per-minute windows replayed from a start time, nothing dropped as late, as written by the backfill."""
    return flatten(service.published_table(spark, run_backfill(spark, tables, run_folder(spark, "backfill"))))


def backfill_folder(out_dir: str, start: int) -> str:
    """Where the backfill from ``start`` keeps its output under ``out_dir``."""
    return os.path.join(out_dir, f"start={start}")


def run_backfill(spark, tables, out_dir: str, start: int = BACKFILL_START) -> str:
    """Write rejected records and the backfilled windows (JSON messages); returns the folder.

    The backfill owns ``out_dir/start=<start>``: a rerun after a stop replaces
    that folder's ``rejected`` and ``windows`` instead of adding duplicates.
    """
    check_start(start)
    folder = backfill_folder(out_dir, start)
    raw = messages(spark, tables)
    recs.rejected_records(raw).write.mode("overwrite").parquet(os.path.join(folder, "rejected"))
    w = backfill_windows(recs.valid_records(raw), start)
    stats.encode_windows(w).write.mode("overwrite").parquet(os.path.join(folder, "windows"))
    return folder


def load_slice_days(spark, tables):
    """The log of loading every landed day into records, rejects and minute windows."""
    folder = run_folder(spark, "load")
    landed = messages(spark, tables)
    for day in daily_load.landed_days(landed):
        daily_load.load_day(landed, day, folder, WindowSpec(MINUTE))
    return daily_load.read_log(spark, folder)


# ---- published output --------------------------------------------------------------------------


def consume_published_windows(spark, tables):
    """Stream every published window message into a table of flat per-metric rows."""
    folder = run_folder(spark, "consumer")
    flat = pub.consume_published_windows(service.read_landed(spark, _path(tables, "published_windows")))
    sink = flat.writeStream.format("parquet").option("checkpointLocation", os.path.join(folder, "checkpoint"))
    sink.trigger(availableNow=True).start(os.path.join(folder, "rows")).awaitTermination()
    return spark.read.schema(flat.schema).parquet(os.path.join(folder, "rows"))


def latest_published_windows(spark, tables):
    """The last delivered copy of each published window."""
    return pub.latest_published_windows(published(spark, tables))


def conflicting_published_windows(spark, tables):
    """Windows published more than once and how their copies differ."""
    return pub.conflicting_published_windows(published(spark, tables))


def rollup_published_windows(spark, tables):
    """Hourly statistics merged from the published per-minute windows."""
    return pub.rollup_published_windows(published(spark, tables), MINUTE, HOUR)


def published_policy_breaches(spark, tables):
    """Published per-minute windows that break a rule of the publisher's policy; fails on an invalid rule."""
    default_policy(spark, tables)
    return pub.policy_breaches(published(spark, tables), rules(spark, tables).where(policy.binds(policy.DEFAULT_SOURCE)), MINUTE)


def current_slice_metrics(spark, tables):
    """The newest statistics of every metric of every slice group, kept up to date from the output topic."""
    folder = run_folder(spark, "current")
    table = os.path.join(folder, "table")

    def replace(current: DataFrame, batch_id: int) -> None:
        current.write.mode("overwrite").parquet(os.path.join(table, f"v={batch_id}"))

    newest = pub.current_metrics(service.read_landed(spark, _path(tables, "published_windows")))
    sink = newest.writeStream.outputMode("complete").foreachBatch(replace).trigger(availableNow=True)
    sink.option("checkpointLocation", os.path.join(folder, "checkpoint")).start().awaitTermination()
    return history.read_history(spark, table)


def published_drift(spark, tables):
    """Last delivered copy of each comparable per-minute window against the same window recomputed from the input."""
    recomputed = stored(tumbling_windows(spark, tables))
    latest = pub.latest_published_windows(published(spark, tables))
    return pub.window_drift(pub.comparable(latest, recomputed, MINUTE), recomputed)


def upsert_window_history(spark, tables):
    """Window history, begun from the deduplicated output topic, after recomputed per-minute windows are merged in."""
    table = os.path.join(run_folder(spark, "history"), "windows")
    latest = pub.latest_published_windows(published(spark, tables))
    history.upsert_history(spark, table, stored(tumbling_windows(spark, tables)), seed=latest)
    return history.read_history(spark, table)


# ---- the streaming service, run over the landed topic --------------------------------------------


def run_service(spark, tables, handler=None, **config) -> str:
    """Stream the landed topic through the service until it is used up; returns the output folder.

    Records are late by the minute of broker time they arrived in, so the output doesn't
    depend on the size of the micro-batches.
    """
    folder = run_folder(spark, "service")
    topic = service.read_landed(spark, _path(tables, "slice_messages"))
    queries = service.start_service(
        topic, folder, os.path.join(folder, "checkpoint"), service.ServiceConfig(late_rule="minute", **config),
        handler=handler, trigger={"availableNow": True})
    for query in queries:
        query.awaitTermination()
    return folder


def _published_by_service(spark, tables, **config) -> DataFrame:
    return flatten(service.published_table(spark, run_service(spark, tables, **config)))


def stream_slice_windows(spark, tables):
    """Per-minute windows the service publishes with a 10-second lateness."""
    return _published_by_service(spark, tables, spec=WindowSpec(MINUTE), lateness=LATENESS)


def late_windows(spark, tables):
    """Per-minute windows the service publishes with the deployed 20-second lateness."""
    return _published_by_service(spark, tables, spec=WindowSpec(MINUTE), lateness=DEPLOYED_LATENESS)


def stream_five_minute_windows(spark, tables):
    """Five-minute windows of the second deployment, 30 seconds of lateness."""
    return _published_by_service(spark, tables, spec=WindowSpec(FIVE_MINUTES), lateness=FIVE_MINUTE_LATENESS)


def stream_sliding_windows(spark, tables):
    """Five-minute windows sliding every minute, as the service publishes them."""
    return _published_by_service(spark, tables, spec=WindowSpec(FIVE_MINUTES, MINUTE), lateness=LATENESS)


def late_records(spark, tables):
    """Each valid record the service drops as late."""
    return service.read_late(spark, run_service(spark, tables, spec=WindowSpec(MINUTE), lateness=LATENESS))


def correct_late_windows(spark, tables):
    """Complete statistics of the windows in which the service lost late records, published anew."""
    spec = WindowSpec(MINUTE)
    folder = run_service(spark, tables, spec=spec, lateness=LATENESS)
    late = service.read_late(spark, folder, keep=tuple(KEY))
    corrected = stored(lateness.corrected_windows(records(spark, tables), late, spec))
    stats.encode_windows(corrected).write.parquet(os.path.join(folder, "corrected"))
    return flatten(corrected, extra=("lost", "published"))


def stream_zero_fill_windows(spark, tables):
    """The service's windows with zero-fill and a one-hour group TTL."""
    return _published_by_service(
        spark, tables, spec=WindowSpec(MINUTE), lateness=LATENESS, empty="ZERO_FILL", ttl=TTL)


#: When the clock of a replay stops: after any time a record can have, and any fill that follows it.
END_OF_TIME = 4_200_000_000


def stream_idle_windows(spark, tables):
    """The service's windows under its own clock, which goes on after the last message until all groups are silent."""
    folder = run_folder(spark, "clocked")
    ticks = os.path.join(folder, "ticks")

    def run_until_used_up() -> None:
        clocked.start_clocked(
            service.read_landed(spark, _path(tables, "slice_messages")), clocked.landed_ticks(spark, ticks), folder,
            os.path.join(folder, "checkpoint"), WindowSpec(MINUTE), LATENESS, TTL, trigger={"availableNow": True}).awaitTermination()

    run_until_used_up()
    clocked.write_tick(spark, ticks, END_OF_TIME)
    run_until_used_up()
    return flatten(service.published_table(spark, folder))


def stream_policy_windows(spark, tables):
    """The service's windows after the publisher's policy."""
    return _published_by_service(
        spark, tables, spec=WindowSpec(MINUTE), lateness=LATENESS, policy=default_policy(spark, tables))


def stream_deduplicated_windows(spark, tables):
    """The service's windows with re-sent messages counted once."""
    return _published_by_service(spark, tables, spec=WindowSpec(MINUTE), lateness=LATENESS, deduplicate=True)


#: Silence, in seconds, that ends a slice's session.
SESSION_GAP = 3600


def stream_slice_sessions(spark, tables):
    """When each slice was active: periods of reporting parted by more than an hour of silence."""
    folder = run_folder(spark, "sessions")
    table = os.path.join(folder, "table")

    def add(batch: DataFrame, batch_id: int) -> None:
        known = versions.read_before(spark, table, batch_id, sessions.SESSION_SCHEMA)
        fresh = sessions.as_sessions(recs.valid_records(batch), SESSION_GAP)
        versions.write_version(sessions.join_sessions(known.unionByName(fresh), SESSION_GAP), table, batch_id)

    topic = service.read_landed(spark, _path(tables, "slice_messages"))
    sink = topic.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    sink.trigger(availableNow=True).start().awaitTermination()
    return versions.read_newest(spark, table, sessions.SESSION_SCHEMA)


def stream_handover_impact(spark, tables):
    """Mean downlink rate of a slice in the five minutes before and after each handover report."""
    folder = run_folder(spark, "handovers")
    topic = service.read_landed(spark, _path(tables, "slice_messages"))
    handovers.start_handover_impact(
        topic, folder, os.path.join(folder, "checkpoint"), WindowSpec(MINUTE), LATENESS, by_minute=True,
        trigger={"availableNow": True}).awaitTermination()
    return handovers.read_impact(spark, folder)


def window_callback(spark, tables):
    """The window records the service hands to a callback, which here keeps them in a table."""
    handed = os.path.join(run_folder(spark, "callback"), "windows")

    def keep(windows: DataFrame, batch_id: int) -> None:
        windows.write.mode("overwrite").parquet(os.path.join(handed, f"batch_id={batch_id}"))

    run_service(spark, tables, handler=keep, spec=WindowSpec(MINUTE), lateness=LATENESS)
    return spark.read.parquet(handed).drop("batch_id")


def lateness_curve(spark, tables):
    """Records the per-minute service would lose as late at each allowed lateness, down to none."""
    return lateness.lateness_curve(records(spark, tables, keep=("kafka_ts",)), WindowSpec(MINUTE))


def stream_rejected_records(spark, tables):
    """Messages and records the service rejects, with the minute of broker time they arrived in."""
    folder = run_service(spark, tables, spec=WindowSpec(MINUTE), lateness=LATENESS)
    minute = F.floor(F.unix_seconds("kafka_ts") / MINUTE) * MINUTE
    return spark.read.parquet(os.path.join(folder, "rejected")).select(
        minute.alias("batch_start"), *recs.RECORD_ID, "reason")
