"""Remove paragraphs that repeat across a corpus, exactly or nearly.

Paragraphs are the lines of a text. Each distinct paragraph gets a MinHash
signature of its five-word runs, in 14 bands of 4 values: a pair at
similarity 0.8 is missed about once in 1,600. Paragraphs that share a band
are compared exactly, linked ones form clusters, and every cluster keeps its
first paragraph by (document, place).

Passages that repeat word for word within longer lines, or across several
lines, are found apart from that (see ``repeated_passages``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path
from .repeated_passages import repeated_passages, without_parts
from .similar_texts import SHINGLE, THRESHOLD, similar_classes
from .words import mix, shingles, words_of

BANDS, ROWS = 14, 4
MIN_WORDS = 50


def _sign(shingle: int):
    """Number of words and band values of each paragraph."""
    turns = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, out = np.zeros(len(texts), np.int64), np.zeros((len(texts), BANDS), np.uint64)
            for words in words_of(texts):
                n = len(words.bounds) - 1
                counts[words.first : words.first + n] = np.diff(words.bounds)
                values, owners = shingles(words, shingle)
                sets, starts = np.unique(owners, return_index=True)
                for i, turn in enumerate(turns if len(sets) else ()):
                    least = np.minimum.reduceat((values ^ turn) * np.uint64(0x9E3779B97F4A7C15), starts)
                    band = out[:, i // ROWS]
                    band[words.first + sets] = mix(band[words.first + sets] + least + np.uint64(i))
            bands = pa.ListArray.from_arrays(np.arange(0, out.size + 1, BANDS, dtype=np.int32), out.view(np.int64).ravel())
            yield pa.StructArray.from_arrays([pa.array(counts), bands], names=["n_words", "bands"])

    return F.arrow_udf(sign, "struct<n_words:bigint,bands:array<bigint>>").asNondeterministic()


def repeated_paragraphs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    threshold: float = THRESHOLD,
    shingle: int = SHINGLE,
) -> DataFrame:
    """Paragraphs and passages of ``min_words`` words or more that belong to a cluster of at least two.

    One row per such paragraph: ``id`` of its document, ``place`` of the line
    (from 0), ``n_words``, the cluster's first paragraph (``first_id``,
    ``first_place``), ``cluster_size`` and ``removed``: false for the first
    one alone. ``start`` is null for a whole line; for a passage that repeats
    within a line or across lines it is the passage's first word in the text
    (from 0), and ``place`` the line it begins on. Equal paragraphs, also within one document, are one cluster.
    Null and empty texts have no paragraphs. Documents that share an id, or
    have none, are told apart by nothing but their text.
    """
    lines = docs.select(F.col(key).alias("id"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    lines = lines.where(F.length("line") >= 2 * min_words - 1)  # shorter lines cannot hold so many words
    lines = lines.select("id", "place", "line", F.xxhash64("line").alias("key"))
    signed = lines.select("id", "place", "key", _sign(shingle)("line").alias("signed"))
    signed = materialize(signed.where(F.col("signed.n_words") >= min_words).select("id", "place", "key", "signed.*"))
    distinct = signed.groupBy("key").agg(F.first("bands").alias("bands"))

    def texts_of(keys: DataFrame) -> DataFrame:
        first = signed.join(keys, "key").groupBy("key").agg(F.min(F.struct("id", "place")).alias("first"))
        one = first.select(F.col("key").alias("one"), F.col("first.id").alias("one_id"), F.col("first.place").alias("one_place"))
        same = (F.col("key") == F.col("one")) & F.col("id").eqNullSafe(F.col("one_id")) & (F.col("place") == F.col("one_place"))
        return lines.join(one, same).select("key", F.col("line").alias("text")).dropDuplicates(["key"])

    roots = similar_classes(distinct, texts_of, threshold, shingle).withColumnRenamed("node", "key")
    found = signed.drop("bands").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    found = materialize(found)
    clusters = found.groupBy("root").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place", "key")).alias("first")
    )
    # Stored first, so that Spark can split the rows of a very large cluster when it joins them.
    repeated = found.join(materialize(clusters.where("cluster_size > 1")), "root")
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("place") == F.col("first.place")) & (F.col("key") == F.col("first.key"))
    whole = repeated.select(
        "id", "place", "n_words", F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place"),
        "cluster_size", (~is_first).alias("removed"), F.lit(None).cast("int").alias("start"),
    )
    whole = materialize(whole)
    passages = repeated_passages(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), min_words)
    known = whole.select(F.col("id").alias("of"), F.col("place").alias("line"), F.col("removed").alias("gone"))
    reported = F.col("id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("line")) & (F.col("removed") == F.col("gone"))
    passages = passages.join(known, reported & (F.col("place") == F.col("last_place")), "left_anti")
    return whole.unionByName(passages.drop("last_place"))


def _cut(parts):
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            texts = []
            for row in rows.to_pylist():
                passages = [(p["start"], p["n_words"]) for p in row["passages"] or []]
                known = row["text"] is not None and row["lines"] is not None
                texts.append(without_parts(row["text"], row["lines"], passages) if known else row["text"])
            yield pa.array(texts, pa.string())

    return F.arrow_udf(cut, "string")(parts)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with the removed paragraphs and passages cut out of ``text``; every document and column stays."""
    removed = repeated_paragraphs(docs, key, text, **settings).where("removed")
    lines = F.collect_set(F.when(F.col("start").isNull(), F.col("place"))).alias("lines")
    passages = F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "n_words"))).alias("passages")
    places = removed.groupBy(F.col("id").alias("cut_id")).agg(lines, passages)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    joined = rows.join(places, F.col("id").eqNullSafe(F.col("cut_id")), "left")
    rest = F.when(F.col("lines").isNull(), F.col("text")).otherwise(_cut(F.struct("text", "lines", "passages")))
    return joined.select(F.col("row").withField(f"`{text}`", rest).alias("row")).select("row.*")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated paragraphs of ``documents``, each with the paragraph that stays in its place."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return repeated_paragraphs(docs).withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})
