"""Jobs that write outputs: backfill, multi-resolution, configured deployments, history merges."""

import os

import pytest
from pyspark.sql import functions as F

from slicestat.operators.stats import flatten, window_table
from slicestat.operators.windows import WindowSpec
from slicestat.plans import history, jobs


def test_backfill_rerun_replaces_output(spark, tables, tmp_path):
    out = jobs.run_backfill(spark, tables, str(tmp_path / "backfill"))
    first = spark.read.parquet(os.path.join(out, "windows")).count()
    assert jobs.run_backfill(spark, tables, str(tmp_path / "backfill")) == out
    assert spark.read.parquet(os.path.join(out, "windows")).count() == first
    assert first == jobs.backfill_slice_windows(spark, tables).select(
        "snssai_sst", "snssai_sd", "dnn", "event", "window_end").distinct().count()
    assert spark.read.parquet(os.path.join(out, "rejected")).count() == jobs.rejected_records(spark, tables).count()
    with pytest.raises(ValueError):
        jobs.run_backfill(spark, tables, str(tmp_path / "backfill"), start=-1)
    with pytest.raises(ValueError):
        jobs.backfill_windows(jobs.records(spark, tables), 0)


def test_multi_resolution_outputs_and_law(spark, tables, tmp_path):
    out = str(tmp_path / "multi")
    jobs.run_multi_resolution(spark, tables, out)
    assert sorted(os.listdir(out)) == ["size=300", "size=60"]
    both = jobs.multi_resolution_windows(spark, tables)
    w = both.select("snssai_sst", "snssai_sd", "dnn", "event", "window_end", "window_duration_seconds",
                    "sample_count").distinct()
    minute = w.where("window_duration_seconds = 60").withColumn(
        "five", F.expr("window_end - pmod(window_end - 1, 300) + 299"))
    summed = minute.groupBy("snssai_sst", "snssai_sd", "dnn", "event", "five").agg(F.sum("sample_count").alias("n"))
    five = w.where("window_duration_seconds = 300")
    joined = five.join(summed, (five.snssai_sst == summed.snssai_sst) & (five.snssai_sd == summed.snssai_sd)
                       & (five.dnn == summed.dnn) & (five.event == summed.event) & (five.window_end == summed.five))
    assert joined.where(five.sample_count != summed.n).count() == 0
    assert joined.count() == five.count()


def test_configured_runs_write_per_setting(spark, tables, tmp_path):
    out = str(tmp_path / "configured")
    refused = {r.setting_id: r.reason for r in jobs.run_configured(spark, tables, out).collect()}
    assert len(refused) == 9 and refused[503] == "invalid_policy"
    written = sorted(f for f in os.listdir(os.path.join(out, "windows")) if f.startswith("setting_id="))
    assert "setting_id=503" not in written
    assert len(written) == 6
    one = spark.read.parquet(os.path.join(out, "windows", "setting_id=501"))
    assert one.count() == jobs.tumbling_windows(spark, tables).select(
        "snssai_sst", "snssai_sd", "dnn", "event", "window_end").distinct().count()


def test_history_upsert_is_idempotent(spark, tables, tmp_path):
    table = str(tmp_path / "history")
    seed = jobs.latest_published_windows(spark, tables)
    recomputed = jobs.tumbling_windows(spark, tables)
    history.upsert_history(spark, table, recomputed, seed=seed)
    first = history.read_history(spark, table)
    rows = sorted(map(tuple, first.collect()), key=str)
    history.upsert_history(spark, table, recomputed)
    again = sorted(map(tuple, history.read_history(spark, table).collect()), key=str)
    assert rows == again
    expected = jobs.upsert_window_history(spark, tables)
    assert sorted(map(tuple, expected.collect()), key=str) == rows


def test_flat_windows_equal_nested(spark, tables):
    recs = jobs.records(spark, tables)
    w = window_table(recs, WindowSpec(60))
    key = ["snssai_sst", "snssai_sd", "dnn", "event", "window_end", "sample_count"]
    assert flatten(w).select(*key).distinct().count() == w.count()
