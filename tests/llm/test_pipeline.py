"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import scale_dir


def test_every_stage_keeps_the_columns_and_the_last_adds_a_shard(spark):
    root = scale_dir("0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = corpus_pipeline.run(spark, root)
    assert found.columns == [*docs.columns, "shard"]
    assert 0 < found.select("doc_id").distinct().count() < docs.count()
    assert found.exceptAll(found.where("shard between 0 and 7")).isEmpty()
