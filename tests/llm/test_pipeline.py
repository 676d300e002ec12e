"""The corpus pipeline over the small tables, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from ledgerlake.llm.texts import stored


def test_stages_pass_documents_on(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-stage")
        after = docs.count()
        assert 0 < after <= before
        before = after
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert docs.where("not decodes").count() == 0


def test_odd_rows_and_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{folder}/documents.parquet").schema
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "s", 0), (None, "a b c", None, None, 5)], schema)
    for docs, rows in ((odd, 3), (odd.where("false"), 0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, folder), "test-stage")
        assert docs.count() == rows
