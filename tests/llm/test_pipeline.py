"""The corpus pipeline over the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_the_documents_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] >= rows[3] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, base).count() >= rows[-1]
