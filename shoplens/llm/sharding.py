"""Spread records over weighted shards by rendezvous hashing.

Every shard draws a number from (record key, shard); the record goes to the
shard with the best draw. The draw -ln(u) / weight makes a shard win in
proportion to its weight, and because each shard's draw ignores the others,
adding a shard moves only the records that the new shard wins, about its
share of them, and moves none between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .numbering import number_rows

SHARDS = 8


def shard_of(key: str, weights: list[float]) -> Column:
    """Shard (0 to len(weights) - 1) of the record whose stable key is in column ``key``.

    Equal keys share a shard; null is a key of its own. A shard of weight 0
    takes nothing. At least one weight must be positive.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be zero or more, and one of them positive")

    def draw(shard: int) -> Column:
        hashed = F.xxhash64(F.lit(shard), F.col(key), F.lit("shard"))
        uniform = (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return -F.log(uniform) / F.lit(float(weights[shard]))

    best = F.least(*[F.struct(draw(i).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0],
                   F.struct(F.lit(float("inf")).alias("draw"), F.lit(len(weights)).alias("shard")))
    return best["shard"]


def assign_shards(docs: DataFrame, key: str, weights: list[float], into: str = "shard") -> DataFrame:
    """Add ``into``: the shard of each row by its ``key``. No shuffle; all other columns stay."""
    return docs.withColumn(into, shard_of(key, weights))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each of ``documents``, with its size, checksum and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(docs, "doc_id", [1.0] * SHARDS)
    placed = assign_shards(placed, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    numbered = number_rows(placed, "shard", [F.xxhash64("doc_id")], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
