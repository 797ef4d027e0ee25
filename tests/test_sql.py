"""The validation jobs against their SQL statements, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

import slicestat
from slicestat.operators import policy
from slicestat.plans import settings

ROOT = os.path.dirname(os.path.abspath(slicestat.__file__))


@pytest.mark.parametrize(
    "sql_file, table, job",
    [
        ("plans/settings_check.sql", "processor_settings", settings.validate_settings),
        ("operators/policy_rules_check.sql", "policy_rules", policy.validate_policy_rules),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, sql_file, table, job, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{table}.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    with open(os.path.join(ROOT, sql_file)) as f:
        expected = sorted(tuple(r) for r in con.execute(f.read()).fetchall())
    got = sorted(tuple(r) for r in job(spark.read.parquet(path)).collect())
    assert expected == got
