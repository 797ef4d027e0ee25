"""The pipeline over the documents of TEST_DATA_DIR and a few rows made up for the test."""

import os

import pytest

import corpus_pipeline
from slicestat.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tables):
    """The smallest tables with copies, a benchmark passage, a made-up secret and odd rows added."""
    out = str(tmp_path_factory.mktemp("corpus"))
    for name in ("labels", "benchmark"):
        queries.table(spark, tables, name).write.parquet(f"{out}/{name}.parquet")
    docs = queries.table(spark, tables, "documents")
    leak = queries.table(spark, tables, "benchmark").first().text
    rows = [(900_001, "w1 w2 w3 password=abcdef12 w4 w5", "en", "s", 0), (900_002, "w1 w2 w3 password=abcdef12 w4 w5", None, None, None),
            (900_003, f"some words before {leak} and after", "en", "s", 1), (900_004, None, None, None, None), (900_005, "", "en", "s", 0)]
    docs.unionByName(spark.createDataFrame(rows, docs.schema)).write.parquet(f"{out}/documents.parquet")
    return out


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert 900_001 in rows and 900_002 not in rows and 900_003 not in rows
    assert 900_004 in rows and 900_005 not in rows  # a null text counts as empty
    assert all(r.exact and r.n_tokens == len(r.ids) for r in rows.values())
    assert len(rows) > 0.5 * docs.count()


def test_empty_table(spark, folder, tmp_path):
    for name in ("labels", "benchmark", "documents"):
        queries.table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert os.path.isdir(folder) and corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_stay_without_labels(spark, folder, tmp_path):
    docs = queries.table(spark, folder, "documents").where("doc_id >= 900001")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        queries.table(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {900_001, 900_003, 900_004}  # the others are copies
