"""The Structured Streaming service against its batch replay."""

import datetime as dt
import os
import statistics

import pyarrow as pa
import pyarrow.parquet as pq
import replay
from helpers import payload, record
from pyspark.sql import functions as F

from slicestat.operators import gaps
from slicestat.operators.stats import flatten
from slicestat.operators.windows import WindowSpec
from slicestat.plans import jobs
from slicestat.sources.messages import RAW_SCHEMA
from slicestat.sources.records import valid_records
from slicestat.streaming import service

ARROW_SCHEMA = pa.schema([
    ("msg_id", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
    ("kafka_ts", pa.timestamp("us", tz="UTC")), ("msg_key", pa.binary()), ("value", pa.binary()),
])


# Broker time per micro-batch when the landed table is streamed.
BATCH_SECONDS = 3 * 3600


class Landing:
    """Writes micro-batches of messages as one file each, in broker order (one minute of broker time apiece)."""

    def __init__(self, folder):
        self.folder = folder
        self.count = 0
        self.batches = 0
        os.makedirs(folder, exist_ok=True)

    def add(self, recs):
        minute = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=self.batches)
        rows = []
        for rec in recs:
            rows.append({"msg_id": self.count, "topic": "network.data.ingested", "kafka_partition": 0,
                         "kafka_offset": self.count, "kafka_ts": minute, "msg_key": None, "value": payload(rec)})
            self.count += 1
        path = os.path.join(self.folder, f"batch-{self.batches:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
        stamp = 1_700_000_000 + 10 * self.batches
        os.utime(path, (stamp, stamp))
        self.batches += 1


def run(spark, landing, out, chk, config, handler=None):
    stream = service.read_landed(spark, landing.folder, files_per_trigger=1)
    queries = service.start_service(stream, out, chk, config, handler=handler, trigger={"availableNow": True})
    for q in queries:
        q.awaitTermination()


def flat_published(spark, out):
    return flatten(service.published_table(spark, out)).collect()


def key_rows(rows):
    return sorted(
        ((r.snssai_sst, r.snssai_sd, r.dnn, r.event, r.window_end, r.sample_count, r.metric, r["count"]) for r in rows),
        key=repr,
    )


def replayed(spark, landing, spec, lateness):
    msgs = spark.read.schema(RAW_SCHEMA).parquet(landing.folder)
    return replay.stream_window_table(valid_records(msgs, keep=("kafka_ts",)), spec, lateness)


def test_late_data_dropped_and_windows_emitted_once(spark, tmp_path):
    landing = Landing(str(tmp_path / "in"))
    for batch in ([105, 106], [125], [126], [107, 121], [200]):
        landing.add([record(t, {"x": float(t)}) for t in batch])
    seen = []
    config = service.ServiceConfig(spec=WindowSpec(10), lateness=2)
    run(spark, landing, str(tmp_path / "out"), str(tmp_path / "chk"), config,
        handler=lambda df, b: seen.extend(df.collect()))
    got = {r.window_end: r.sample_count for r in service.published_table(spark, str(tmp_path / "out")).collect()}
    assert got == {110: 2, 130: 3}
    assert sorted(r.window_end for r in seen) == [110, 130]
    assert all(set(r.tags) == {"snssai_sst", "snssai_sd", "dnn", "event"} for r in seen)
    expected = replayed(spark, landing, WindowSpec(10), 2)
    assert key_rows(flat_published(spark, str(tmp_path / "out"))) == key_rows(flatten(expected).collect())
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert rejects.count() == 0


def test_rejects_are_written_and_counted(spark, tmp_path):
    landing = Landing(str(tmp_path / "in"))
    # Made up for the test: a cut payload, a non-object element, a record without snssai_sst, a junk time.
    landing.add([record(5), "{cut", [record(6), 7]])
    landing.add([{"tags": {"dnn": "x"}, "timestamp": 8}, record("junk")])
    stream = service.read_landed(spark, landing.folder, files_per_trigger=1)
    queries = service.start_service(stream, str(tmp_path / "out"), str(tmp_path / "chk"),
                                    service.ServiceConfig(spec=WindowSpec(10), lateness=0), handler=None,
                                    trigger={"availableNow": True})
    for q in queries:
        q.awaitTermination()
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect())
    assert reasons == ["bad_time", "malformed", "missing_tag", "not_object"]
    observed = [p["observedMetrics"]["rejects"] for p in queries[0].recentProgress if p.get("observedMetrics")]
    assert sum(o["rejected"] for o in observed) == 4
    assert sum(o["malformed"] for o in observed) == 1
    # Rejects and windows come from one reading of the topic.
    assert sum(landing.folder in q.lastProgress["sources"][0]["description"] for q in queries) == 1


def test_record_for_window_closing_in_its_own_batch(spark, tmp_path):
    landing = Landing(str(tmp_path / "in"))
    for batch in ([105], [125], [108], [140]):
        landing.add([record(t) for t in batch])
    counts = {}
    for rule in ("batch", "spark"):
        out = str(tmp_path / f"out-{rule}")
        config = service.ServiceConfig(spec=WindowSpec(10), lateness=2, late_rule=rule)
        run(spark, landing, out, str(tmp_path / f"chk-{rule}"), config)
        counts[rule] = {r.window_end: r.sample_count for r in service.published_table(spark, out).collect()}
    # The watermark in force for the third micro-batch is 125 - 2, so 108 misses [100, 110).
    assert counts["batch"] == {110: 1, 130: 1}
    assert counts["spark"] == {110: 2, 130: 1}
    (late,) = service.read_late(spark, str(tmp_path / "out-batch")).collect()
    assert (late.window_end, late.watermark) == (110, 123.0)


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    batches = [[5, 7], [15], [31, 12], [44], [61], [90]]
    config = service.ServiceConfig(spec=WindowSpec(10), lateness=1)
    one = Landing(str(tmp_path / "one"))
    for b in batches:
        one.add([record(t) for t in b])
    run(spark, one, str(tmp_path / "out1"), str(tmp_path / "chk1"), config)
    two = Landing(str(tmp_path / "two"))
    for b in batches[:3]:
        two.add([record(t) for t in b])
    run(spark, two, str(tmp_path / "out2"), str(tmp_path / "chk2"), config)
    for b in batches[3:]:
        two.add([record(t) for t in b])
    run(spark, two, str(tmp_path / "out2"), str(tmp_path / "chk2"), config)
    a = key_rows(flat_published(spark, str(tmp_path / "out1")))
    b = key_rows(flat_published(spark, str(tmp_path / "out2")))
    assert a == b
    assert len({r[4] for r in b}) == len(b)


def test_only_open_windows_wait(spark, tmp_path):
    """A window is published by the micro-batch that closes it; statistics are kept for later ones only."""
    landing = Landing(str(tmp_path / "in"))
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    for batch in ([5, 7, 15, 31], [32, 38], [55]):
        landing.add([record(t, {"x": float(t * t)}) for t in batch])
    run(spark, landing, out, chk, service.ServiceConfig(spec=WindowSpec(10), lateness=1))
    waiting = lambda n: {r.window_end for r in spark.read.parquet(f"{chk}/open/batch_id={n}").collect()}
    assert [waiting(n) for n in range(3)] == [{40}, {40}, {60}]
    windows = spark.read.parquet(f"{out}/windows")
    assert {(r.batch_id, r.window_end) for r in windows.collect()} == {(0, 10), (0, 20), (2, 40)}
    (merged,) = [r for r in flat_published(spark, out) if r.window_end == 40]
    values = [31.0**2, 32.0**2, 38.0**2]
    assert (merged.sample_count, merged["count"], merged.min, merged.max) == (3, 3, values[0], values[2])
    assert abs(merged.mean - statistics.mean(values)) < 1e-9 and abs(merged.std - statistics.stdev(values)) < 1e-9


def test_filled_windows_come_in_even_files(spark, tmp_path):
    """Fills and the windows around them share files, so that no reader gets all of the fills."""
    landing = Landing(str(tmp_path / "in"))
    landing.add([record(t, event=e) for t in (5, 3000) for e in "ABCDEFGH"])
    run(spark, landing, str(tmp_path / "out"), str(tmp_path / "chk"),
        service.ServiceConfig(spec=WindowSpec(10), lateness=0, empty="ZERO_FILL"))
    files = [f for f in os.listdir(tmp_path / "out" / "windows" / "batch_id=0") if f.endswith(".parquet")]
    assert len(files) == 1
    assert spark.read.parquet(str(tmp_path / "out" / "windows")).count() == 8


def test_zero_fill_across_batches_matches_batch_fill(spark, tmp_path):
    spec = WindowSpec(10)
    landing = Landing(str(tmp_path / "in"))
    plan = [
        [record(5, {"x": 1.0, "y": 2.0}), record(6, {"x": 1.0}, event="B")],
        [record(25, {"y": 1.0})],
        [record(41, event="B")],
        [record(95, {"x": 3.0})],
        [record(150, event="C")],
        [record(400)],
    ]
    for b in plan:
        landing.add(b)
    config = service.ServiceConfig(spec=spec, lateness=0, empty="ZERO_FILL", ttl=30)
    run(spark, landing, str(tmp_path / "out"), str(tmp_path / "chk"), config)
    got = key_rows(flat_published(spark, str(tmp_path / "out")))
    non_empty = replayed(spark, landing, spec, 0)
    expected = key_rows(flatten(gaps.zero_fill(non_empty, spec, ttl=30)).collect())
    assert got == expected
    assert any(r[5] == 0 for r in got)


def test_replay_rule_on_tables(spark, tables):
    import brute

    raw = [r.asDict() for r in spark.read.parquet(os.path.join(tables, "slice_messages.parquet")).collect()]
    recs = brute.valid_records(raw)
    kept, late, final = brute.stream_kept(recs, 60, 60, 10)
    expected = {}
    for r, e in kept:
        if e <= final:
            expected[(r["key"], e)] = expected.get((r["key"], e), 0) + 1
    table = replay.stream_window_table(
        valid_records(spark.read.parquet(os.path.join(tables, "slice_messages.parquet")), keep=("kafka_ts",)),
        WindowSpec(60), 10,
    )
    got = {((r.snssai_sst, r.snssai_sd, r.dnn, r.event), r.window_end): r.sample_count for r in table.collect()}
    assert got == expected
    late_rows = replay.late_records(
        valid_records(spark.read.parquet(os.path.join(tables, "slice_messages.parquet")), keep=("kafka_ts",)),
        WindowSpec(60), 10,
    )
    assert late_rows.count() == len(late)
    assert late_rows.where(F.col("window_end") > F.col("watermark")).count() == 0


def test_service_on_landed_table_matches_replay(spark, tables, tmp_path):
    """The landed topic streamed three hours of broker time per micro-batch, tumbling and sliding."""
    msgs = spark.read.parquet(os.path.join(tables, "slice_messages.parquet"))
    hour = F.floor(F.unix_seconds("kafka_ts") / BATCH_SECONDS)
    folder = str(tmp_path / "landed")
    hours = [r[0] for r in msgs.select(hour.alias("h")).distinct().orderBy("h").collect()]
    for i, h in enumerate(hours):
        part = msgs.where(hour == h).toPandas()
        path = os.path.join(folder, f"hour-{i:05d}.parquet")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(pa.Table.from_pandas(part, schema=ARROW_SCHEMA, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    recs = valid_records(msgs, keep=("kafka_ts",))
    cases = [(WindowSpec(60), "batch", 1, "minute"), (WindowSpec(300, 60), "batch", 1, "sliding"),
             (WindowSpec(60), "spark", 2, "minute-spark-rule")]
    for spec, rule, lag, name in cases:
        landing = Landing(folder)
        config = service.ServiceConfig(spec=spec, lateness=10, late_rule=rule)
        out, chk = str(tmp_path / f"out-{name}"), str(tmp_path / f"chk-{name}")
        run(spark, landing, out, chk, config)
        expected = replay.stream_window_table(recs, spec, 10, batch_seconds=BATCH_SECONDS, lag=lag)
        assert key_rows(flat_published(spark, out)) == key_rows(flatten(expected).collect()), name
        if rule == "batch":
            late = service.read_late(spark, out)
            expected_late = replay.late_records(recs, spec, 10, batch_seconds=BATCH_SECONDS)
            assert late.count() == expected_late.count(), name
    # Zero-fill with a one-hour TTL across all micro-batches and every slice group.
    spec = WindowSpec(60)
    config = service.ServiceConfig(spec=spec, lateness=10, empty="ZERO_FILL", ttl=3600)
    out, chk = str(tmp_path / "out-fill"), str(tmp_path / "chk-fill")
    run(spark, Landing(folder), out, chk, config)
    non_empty = replay.stream_window_table(recs, spec, 10, batch_seconds=BATCH_SECONDS)
    expected = flatten(gaps.zero_fill(non_empty, spec, ttl=3600)).collect()
    got = flat_published(spark, out)
    assert len(got) == len(expected)
    assert key_rows(got) == key_rows(expected)


def test_jobs_run_the_service_over_the_landed_table(spark, tables):
    recs = valid_records(spark.read.parquet(f"{tables}/slice_messages.parquet"), keep=("kafka_ts",)).persist()
    spec = WindowSpec(60)
    rounded = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.fillna("").fillna(-1).collect())
    assert rounded(jobs.stream_slice_windows(spark, tables)) == rounded(flatten(replay.stream_window_table(recs, spec, 10)))
    assert rounded(jobs.late_records(spark, tables)) == rounded(replay.late_records(recs, spec, 10))
    rejected = jobs.stream_rejected_records(spark, tables).drop("batch_start")
    assert rounded(rejected) == rounded(jobs.rejected_records(spark, tables))
    recs.unpersist()
