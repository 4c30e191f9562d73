"""The whole pipeline on a small documents table."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, sf001), name)
        assert after.dtypes == docs.dtypes
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    assert docs.where(F.col("text").rlike('token = "[0-9a-f]{40}"')).isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_repeated_rows_and_rows_without_id(spark):
    texts = ["the old river runs past green fields", "seven birds sing over a stone house", "clouds drift low above the sea at dawn"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2])]
    docs = spark.createDataFrame([(i, "s", t) for i, t in rows], "doc_id long, source string, text string")
    expected = {(1, texts[0]), (None, texts[1]), (2, texts[2])}
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        got = [(r["doc_id"], r["text"]) for r in docs.collect()]
        assert len(got) == 3 and set(got) == expected
