"""Near-duplicate documents by dart-throwing weighted MinHash.

Every element of a weighted set owns a region: its weight wide, and as high
as time runs. Darts land on the plane at places that depend only on the
element's hash, one per unit of area on average. Each dart that hits the
set's region belongs to one of k coordinates, and the earliest dart of each
coordinate is the signature (Christiani, 2020). Two sets agree in a
coordinate with probability equal to their weighted Jaccard similarity, and
a set needs about k ln k darts however many elements it has.

Documents are sets of five-word runs. Signatures are cut into bands; texts
that share one are compared exactly (see ``similar_texts``). With 45 bands of
7 coordinates, a pair at similarity 0.8 is missed about once in 40,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path
from .similar_texts import SHINGLE, THRESHOLD, similar_classes
from .words import mix, shingles, words_of

BANDS, ROWS = 45, 7
CELLS = 300_000
HAS_WORDS = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((mix(x) >> np.uint64(11)) + 0.5) * (1.0 / (1 << 53))


def _throw(elements, weights, owners, until, n, k) -> np.ndarray:
    """Earliest dart per set and coordinate among darts before ``until`` (by set); infinite where none landed.

    An element's region is cut into cells one unit wide and one unit of time
    high. A cell's darts follow each other at exponential distances, so each
    cell can be thrown on its own and always looks the same.
    """
    high = np.ceil(until[owners]).astype(np.int64)
    wide = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), high * wide)
    cell = np.arange(len(of)) - np.repeat(np.cumsum(high * wide) - high * wide, high * wide)
    slab, begin = cell // high[of], cell % high[of]
    seed = mix(mix(elements[of] + slab.astype(np.uint64)) + begin.astype(np.uint64))
    room, limit, base = (weights[of] - slab), until[owners[of]] - begin, owners[of] * k
    earliest, time, begin = np.full(n * k, np.inf), np.zeros(len(of)), begin.astype(float)
    for turn in range(1, 1 << 20):
        time = time - np.log(_uniform(seed + np.uint64(3 * turn)))
        on = time < np.minimum(limit, 1.0)
        if not on.any():
            return earliest.reshape(n, k)
        seed, time, begin, room, limit, base = seed[on], time[on], begin[on], room[on], limit[on], base[on]
        place = mix(seed + np.uint64(3 * turn + 1))
        hit = slice(None) if (room >= 1).all() else _uniform(seed + np.uint64(3 * turn + 2)) < room
        np.minimum.at(earliest, (base + (place % np.uint64(k)).astype(np.int64))[hit], (begin + time)[hit])
    raise AssertionError("a cell holds about one dart")


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n: int, k: int) -> np.ndarray:
    """Signatures (n sets by ``k`` coordinates) of weighted sets given as (element hash, weight, set number).

    Elements are distinct within a set (with equal weights, repeats do no
    harm), ordered by set. A set without elements has infinite times only.
    """
    out = np.full((n, k), np.inf)
    total = np.bincount(owners, weights, n)
    until = np.divide(k * (np.log(k) + 2), total, out=np.zeros(n), where=total > 0)
    open_sets = np.flatnonzero(total > 0)
    while len(open_sets):
        number = np.full(n, -1)
        number[open_sets] = np.arange(len(open_sets))
        mine = np.flatnonzero(number[owners] >= 0)
        cells = np.cumsum(np.ceil(until[owners[mine]]) * np.ceil(weights[mine]))
        at = 0
        while at < len(mine):  # runs of whole sets of about CELLS cells
            stop = int(np.searchsorted(cells, (cells[at - 1] if at else 0) + CELLS))
            stop = int(np.searchsorted(owners[mine], owners[mine[min(stop, len(mine) - 1)]], "right"))
            part = mine[at:stop]
            sets, local = np.unique(owners[part], return_inverse=True)
            out[sets] = _throw(elements[part], weights[part], local, until[sets], len(sets), k)
            at = stop
        open_sets = open_sets[np.isinf(out[open_sets]).any(axis=1)]
        until[open_sets] *= 2
    return out


def _bands(bands: int, rows: int, shingle: int):
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = np.zeros((len(texts), bands), np.int64)
            for words in words_of(texts):
                values, owners = shingles(words, shingle)
                n = len(words.bounds) - 1
                times = dart_signatures(values, np.ones(len(values)), owners, n, bands * rows).view(np.uint64)
                for band in range(bands):
                    one = np.zeros(n, np.uint64)
                    for column in times[:, band * rows : (band + 1) * rows].T:
                        one = mix(one + column)
                    out[words.first : words.first + n, band] = mix(one + np.uint64(band)).view(np.int64)
            yield pa.ListArray.from_arrays(np.arange(0, out.size + 1, bands, dtype=np.int32), out.ravel())

    return F.arrow_udf(sign, "array<bigint>")


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, shingle: int = SHINGLE
) -> DataFrame:
    """Class of every document that has words: (``id``, ``text_key``, ``root``, ``class_id``, ``class_size``).

    Equal texts share a class, and so do texts linked by chains of pairs whose
    runs of ``shingle`` words have a Jaccard similarity of ``threshold`` or
    more. ``class_id`` is the smallest id in the class (null only if all its
    ids are null). Null, empty and wordless texts are left out: they resemble
    nothing. ``text_key`` is a 64-bit hash of the text. ``root`` tells classes
    apart also where unlike texts share an id.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    rows = rows.where(F.col("text").rlike(HAS_WORDS))
    signed = materialize(rows.select("id", "key", _bands(BANDS, ROWS, shingle)("text").alias("bands")))
    distinct = signed.groupBy("key").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))

    def texts_of(keys: DataFrame) -> DataFrame:
        one = signed.join(keys, "key").groupBy("key").agg(F.min("id").alias("one"))
        same = (rows["key"] == one["key"]) & rows["id"].eqNullSafe(one["one"])
        return rows.join(one, same).select(rows["key"], "text").dropDuplicates(["key"])

    roots = similar_classes(distinct, texts_of, threshold, shingle)
    found = signed.select("id", "key").join(roots.withColumnRenamed("node", "key"), "key", "left")
    found = materialize(found.withColumn("root", F.coalesce("root", "key")))
    # Stored first, so that Spark can split the rows of a very large class when it joins them.
    classes = materialize(found.groupBy("root").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size")))
    return found.join(classes, "root").select("id", F.col("key").alias("text_key"), "root", "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id.

    Rows repeated in full, or with the same id and text, count as copies.
    Documents without words all stay. Columns stay as they are.
    """
    classes = near_duplicate_classes(docs, key, text, threshold)
    best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("best")
    kept = classes.groupBy("root").agg(best)
    kept = kept.select(F.col("best.id").alias("kept_id"), F.col("best.text_key").alias("kept_key"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    wordy = F.coalesce(F.col("text").rlike(HAS_WORDS), F.lit(False))
    named = rows.where(wordy).select("row", "id", F.xxhash64("text").alias("key"))
    one = named.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
    return one.dropDuplicates(["id", "key"]).select("row.*").unionByName(rows.where(~wordy).select("row.*"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of each of ``documents``; a document without words is a class of its own."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    classes = near_duplicate_classes(docs)
    alone = docs.where(~F.coalesce(F.col("text").rlike(HAS_WORDS), F.lit(False)))
    return classes.select(F.col("id").alias("doc_id"), "class_id", "class_size").unionByName(
        alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    )
