"""Loading landed days into tables of records, rejects and windows."""

import datetime as dt
import os

import brute
from helpers import by_window, make_messages, record, same_windows
from pyspark.sql import functions as F

from slicestat.operators.stats import flatten
from slicestat.plans import daily_load, jobs

DAYS = [dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc) for d in (2, 3, 4)]


def windows_in(spark, folder):
    return by_window(flatten(daily_load.read_windows(spark, folder)).collect())


def log_in(spark, folder):
    return sorted(tuple(r) for r in daily_load.read_log(spark, folder).collect())


def test_log_and_windows_of_the_landed_topic(spark, tables, tmp_path):
    landed, folder = jobs.messages(spark, tables), str(tmp_path)
    days = daily_load.landed_days(landed)
    for day in days:
        daily_load.load_day(landed, day, folder)
    unique = {r.msg_id: r.asDict() for r in landed.collect()}
    found = brute.valid_records(unique.values())
    assert not same_windows(brute.window_stats(found, 60), windows_in(spark, folder))
    log = log_in(spark, folder)
    assert [r[0] for r in log] == days
    assert sum(r[1] for r in log) == len(unique) and sum(r[1] + r[2] for r in log) == landed.count()
    assert sum(r[3] for r in log) == len(found)
    assert sum(r[4] for r in log) == jobs.rejected_records(spark, tables).dropDuplicates(["msg_id", "record_index"]).count()
    before = windows_in(spark, folder)
    daily_load.load_day(landed, days[0], folder)
    assert log_in(spark, folder) == log and windows_in(spark, folder) == before


def test_late_records_and_a_changed_day(spark, tmp_path):
    """A record of an earlier day joins its window there, and leaves it when its load no longer has it."""
    noon = [d.timestamp() for d in DAYS]
    rows = [record(noon[0], {"x": 1}), record(noon[1], {"x": 2}), record(noon[0] + 1, {"x": 4}), record(noon[0] - 86400), "junk"]
    landed = make_messages(spark, rows, [DAYS[0], DAYS[1], DAYS[1], DAYS[1], DAYS[2]])
    folder = str(tmp_path)
    for day in DAYS:
        daily_load.load_day(landed, day.date(), folder)
    assert log_in(spark, folder) == [
        (DAYS[0].date(), 1, 0, 1, 0, 0, 1), (DAYS[1].date(), 3, 0, 3, 0, 2, 3), (DAYS[2].date(), 1, 0, 0, 1, 0, 0)]
    counts = lambda: {end: n for (_, end), (n, _) in windows_in(spark, folder).items()}
    assert counts() == {noon[0] - 86340: 1, noon[0] + 60: 2, noon[1] + 60: 1}
    assert sorted(os.listdir(f"{folder}/records/load_date=2026-03-03"))[-3:] == [f"event_date=2026-03-0{d}" for d in (1, 2, 3)]
    daily_load.load_day(landed.where(F.col("msg_id") < 2), DAYS[1].date(), folder)
    assert counts() == {noon[0] + 60: 1, noon[1] + 60: 1}


def test_no_messages(spark, tmp_path):
    folder = str(tmp_path / "none")
    assert daily_load.landed_days(make_messages(spark, [])) == []
    assert log_in(spark, folder) == [] and windows_in(spark, folder) == {}
