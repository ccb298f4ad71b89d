"""The corpus pipeline over a small sample."""

from __future__ import annotations

import corpus_pipeline
from conftest import sample


def test_every_stage_takes_effect_and_keeps_the_columns(spark):
    documents = spark.read.parquet(f"{sample('sf0.001')}/documents.parquet")
    out = corpus_pipeline.run(spark, sample("sf0.001"))
    assert 0 < out.count() < documents.count()
    assert out.where("n_tokens <> size(token_ids)").count() == 0
    kept = corpus_pipeline.drop_duplicates(spark, documents, sample("sf0.001"))
    assert kept.columns == documents.columns and kept.count() < documents.count()


def test_copies_from_four_fifths_similarity_on_are_dropped(spark):
    words = [f"w{i}" for i in range(204)]
    changed = lambda n: " ".join("new" if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words))
    # Four changed words leave 180 of 220 shingles in common, five leave 175 of 225.
    near = spark.createDataFrame([(1, changed(0)), (2, changed(4))], "doc_id long, text string")
    far = spark.createDataFrame([(1, changed(0)), (2, changed(5))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_duplicates(spark, near, "").collect()] == [1]
    assert corpus_pipeline.drop_duplicates(spark, far, "").count() == 2
