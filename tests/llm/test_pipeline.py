"""The whole pipeline over a small corpus."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from hashtide.sources.tables import table_path


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stages_keep_the_columns_and_clean_documents(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    documents = spark.read.parquet(table_path(table_dir, "documents"))
    docs, counts = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, table_dir))
        if name != "packing":
            assert docs.columns == documents.columns
            counts.append(docs.count())
            assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] // 2
    assert docs.select("doc_id").distinct().count() == counts[-1]
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(table_path(sf001, "documents")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf001))
    assert docs.count() == 0
