"""Fuzzy fingerprints: texts that share most of their bytes get similar digests.

A digest counts hashed byte triplets in 256 buckets and stores, for each
bucket, which quarter of the buckets its count falls in (two bits), after a
byte for the text's length on a log scale. Two digests differ by the
distances of their quarters and lengths; unrelated texts differ by about the
score's bound, so likeness runs from 0 (unrelated) to 1 (equal digests).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path

BUCKETS = 256
GAPS = (0, 2, 5)
LENGTH_STEP = 1.1
#: Mean distance of two independent quarters is 1.25; lengths count as up to 16 buckets.
BOUND = 1.25 * BUCKETS
_TRIPLET = np.random.default_rng(2).integers(0, 1 << 32, (3, 256), dtype=np.uint32)


def digest(text: bytes) -> bytes:
    """Length byte and 64 bytes of quarters. Texts too short for a triplet have empty buckets only."""
    data = np.frombuffer(text, np.uint8)
    n = max(0, len(data) - GAPS[-1])
    hashed = np.zeros(n, np.uint32)
    for gap, table in zip(GAPS, _TRIPLET):
        hashed += table[data[gap : gap + n]]
    counts = np.bincount((hashed * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quarters[:, 0] << 6 | quarters[:, 1] << 4 | quarters[:, 2] << 2 | quarters[:, 3]
    length = min(255, round(np.log(len(data) + 1) / np.log(LENGTH_STEP)))
    return bytes([length]) + packed.astype(np.uint8).tobytes()


def _quarters(packed: bytes) -> np.ndarray:
    return (np.frombuffer(packed, np.uint8)[1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, 0 for a difference at or beyond that of unrelated texts."""
    apart = np.abs(_quarters(a).astype(int) - _quarters(b)).sum() + min(16, abs(a[0] - b[0]))
    return max(0.0, 1.0 - float(apart) / BOUND)


def fingerprint_texts(text: str):
    """Hex digest of the texts in a column; null counts as empty."""

    def hexed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([digest((t.as_py() or "").encode()).hex() for t in texts], pa.string())

    return F.arrow_udf(hexed, "string")(text)


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the next text's beginning."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _describe(ids: list, texts: list[str]) -> list[tuple]:
    """A result row for every text but the last, which only serves as the one before it's next."""
    prints = [digest(t.encode()) for t in texts]
    rows = []
    for i in range(len(texts) - 1):
        edited = _edited(texts[i], texts[i + 1]).encode()
        other = digest(edited)
        rows.append(
            (ids[i], len(texts[i]), hashlib.sha256(edited).hexdigest(), prints[i].hex(), other.hex(),
             likeness(prints[i], other), likeness(prints[i], prints[i + 1]))
        )
    return rows


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe a task's texts, sorted by id; its first and last text come along for the neighbouring tasks."""
    names = [*RESULT.replace(",", "").split()[::2], "text", "is_last"]
    kinds = pa.schema(list(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.string(), pa.bool_()])))

    def batch(rows):
        return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], kinds)

    ids, texts = [], []
    for part in batches:
        if part.num_rows and not ids:
            yield batch([(part["doc_id"][0].as_py(), *[None] * 6, part["text"][0].as_py() or "", False)])
        ids = ids[-1:] + part["doc_id"].to_pylist()
        texts = texts[-1:] + [t or "" for t in part["text"].to_pylist()]
        yield batch([(*row, None, None) for row in _describe(ids, texts)])
    if ids:
        yield batch([(ids[-1], *[None] * 6, texts[-1], True)])


def _at_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        rows = [_describe([i, None], [a, b])[0] for i, a, b in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "following")))]
        names = RESULT.replace(",", "").split()[::2]
        kinds = pa.schema(list(zip(names, [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])))
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], kinds)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each of ``documents`` and how alike it is to an edited form of itself and to the next one.

    The documents are dealt out once, by ranges of id. A task sees its
    documents' successors except the last one's; those few pairs, one per
    task, are described in a second small pass.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    dealt = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    found = materialize(dealt.mapInArrow(_in_order, f"{RESULT}, text string, is_last boolean"))
    borders = found.where(F.col("is_last").isNotNull())
    in_order = Window.partitionBy(F.lit(0)).orderBy("doc_id", "is_last")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("doc_id").over(in_order), F.first("doc_id").over(whole))
    pairs = borders.select("doc_id", "is_last", following.alias("next_id")).where("is_last").select(F.col("doc_id").alias("last_id"), "next_id")
    lasts, firsts = borders.where("is_last").select("doc_id", "text"), borders.where("not is_last")
    firsts = firsts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("following"))
    joined = lasts.join(pairs, F.col("doc_id").eqNullSafe(F.col("last_id")))
    joined = joined.join(firsts, F.col("next_id").eqNullSafe(F.col("first_id"))).select("doc_id", "text", "following")
    return found.where(F.col("is_last").isNull()).drop("text", "is_last").unionByName(joined.mapInArrow(_at_borders, RESULT))
