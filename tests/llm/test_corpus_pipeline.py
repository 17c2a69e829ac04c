"""The stages in order, on made-up documents."""

from __future__ import annotations

import corpus_pipeline as P
from tests.llm.odd_rows import documents, frame


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    seen = []
    for name, stage in P.STAGES:
        out = stage(spark, docs, small_dir)
        seen.append(out.count())
        if name != "pack":
            assert out.columns == columns
            docs = spark.createDataFrame(out.collect(), out.schema)
    known, lines, distinct, _, pieces = seen
    assert known == lines == 1000 and 700 < distinct < 1000 and pieces > 0


def test_stages_take_odd_and_no_rows(spark, small_dir):
    for rows in (documents(), []):
        docs = frame(spark, rows)
        for _, stage in P.STAGES:
            docs = stage(spark, docs, small_dir)
        assert (docs.count() > 0) == bool(rows)
