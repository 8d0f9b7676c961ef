"""The corpus pipeline on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from texts import prose

import corpus_pipeline


@pytest.mark.parametrize("labelled", [[], [None] * 30, [0] * 30, [1] * 30], ids=["empty", "null", "clean", "toxic"])
def test_labels_that_teach_nothing_drop_nothing(spark, documents, workdir, labelled):
    docs = documents([(i, prose(i, 60)) for i in range(30)]).withColumn("source", F.lit("one"))  # nothing to mix
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = spark.createDataFrame(list(enumerate(labelled)), "doc_id long, toxic int")
    labels.write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, workdir).count() == 30
    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(30))
