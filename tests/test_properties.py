"""Properties of the window statistics on generated records."""

import json

import brute
from helpers import by_window, make_messages, record, same_windows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slicestat.operators import gaps
from slicestat.operators.stats import flatten, window_table
from slicestat.operators.windows import WindowSpec
from slicestat.sources.records import valid_records

values = st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.integers(-1000, 1000), st.booleans(),
                   st.just("12.5"), st.none())
metric_bags = st.dictionaries(st.sampled_from(["ul", "dl", "pdb"]), values, max_size=3)
records = st.lists(
    st.tuples(st.integers(0, 400), metric_bags, st.sampled_from(["1", "2"]), st.sampled_from(["PERF_DATA", "QOS"])),
    min_size=1, max_size=40,
)
specs = st.sampled_from([WindowSpec(60), WindowSpec(25, 10), WindowSpec(100, 20), WindowSpec(30, 30, 7)])


def as_messages(spark, rows, partitions):
    recs = [record(t, bag, sst=sst, event=ev) for t, bag, sst, ev in rows]
    return make_messages(spark, recs).repartition(partitions), recs


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, spec=specs, partitions=st.integers(1, 5))
def test_statistics_match_and_laws_hold(spark, rows, spec, partitions):
    msgs, recs = as_messages(spark, rows, partitions)
    valid = valid_records(msgs)
    table = window_table(valid, spec)
    got = by_window(flatten(table).collect())
    raw = [{"msg_id": i, "value": json.dumps(r).encode()} for i, r in enumerate(recs)]
    expected = brute.window_stats(brute.valid_records(raw), spec.size, spec.slide, spec.origin)
    assert same_windows(expected, got) == 0
    for n, ms in got.values():
        assert all(m[4] <= n for m in ms.values())
    if spec.tumbling and spec.origin is None:
        assert sum(n for n, _ in got.values()) == len(recs)
    filled = gaps.zero_fill(table, spec)
    kept = by_window(flatten(filled.where("sample_count > 0")).collect())
    assert same_windows(got, kept) == 0
