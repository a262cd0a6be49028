"""Prepare a training corpus from ``documents``: five stages, each stored before the next one reads it.

Toxic documents go, one of each group of near duplicates stays, documents
that repeat benchmark text go, the sources are mixed to their target weights,
and the mix is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import contamination, mixing, near_duplicates, sharding, toxicity
from shoplens.sources.storage import materialize
from shoplens.sources.tables import table_path


def clean_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on ``labels``, does not reject."""
    return toxicity.remove_toxic(spark, docs, toxicity.train_on_labels(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat nothing of ``benchmark``."""
    return contamination.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.emit_copies(mixing.mix_sources(docs, "doc_id", "source", mixing.word_count(F.col("text"))))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ``shard`` that their id belongs to."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * sharding.SHARDS)


STAGES = [
    ("toxicity", clean_toxicity),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
