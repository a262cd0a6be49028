"""Join texts whose word runs overlap enough, given bands of a similarity-preserving signature.

Two texts that share a band meet in a bucket. Buckets with the same members
are compared once, and in a bucket the exact Jaccard similarity decides. A
bucket's texts are walked like a graph: each reached text is compared with
those not reached yet, so every pair is either compared or already connected
through other links, while the links reported never exceed the members.

Large buckets are cut into pieces. After the pieces have been compared, only
the texts outside a bucket's largest class meet the other pieces, so a large
group of near copies costs about as much as its size, not its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.storage import materialize
from .words import shingles, words_of

THRESHOLD = 0.8
SHINGLE = 5
PIECE = 2_000


def _links(ids: np.ndarray, starts: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Links between sets (sorted distinct ``ids``, each from its start on) that join all similar ones."""
    sizes = np.diff(np.append(starts, len(ids)))
    if len(starts) == 2:
        shared = len(np.intersect1d(ids[: starts[1]], ids[starts[1] :], assume_unique=True))
        if shared >= threshold * (len(ids) - shared):
            yield 0, 1
        return
    names, ids = np.unique(ids, return_inverse=True)
    unseen, reached = np.arange(len(starts)), []
    while len(unseen):
        if not reached:
            reached, unseen = [unseen[0]], unseen[1:]
        at = reached.pop()
        marked = np.zeros(len(names), bool)
        marked[ids[starts[at] : starts[at] + sizes[at]]] = True
        shared = np.add.reduceat(marked[ids], starts, dtype=np.int64)[unseen]
        similar = shared >= threshold * (sizes[at] + sizes[unseen] - shared)
        for other in unseen[similar]:
            yield at, other
        reached += unseen[similar].tolist()
        unseen = unseen[~similar]


def _compare(threshold: float, shingle: int) -> Callable:
    """An Arrow function over rows (group, key, text) sorted by group that gives the links of each group."""

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            groups = table["group"].to_numpy()
            cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if cut:
                yield table.slice(0, cut)
            rest = table.slice(cut)
        if rest is not None and rest.num_rows:
            yield rest

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            groups, keys = table["group"].to_numpy(), table["key"].to_numpy()
            texts = table["text"].cast(pa.large_string()).combine_chunks()
            parts = []
            for words in words_of(texts):
                values, owners = shingles(words, shingle)
                order = np.lexsort((values, owners))
                values, owners = values[order], owners[order]
                new = np.ones(len(values), bool)
                new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
                parts.append((values[new], owners[new] + words.first))
            ids, owners = (np.concatenate(x) for x in zip(*parts))
            first = np.searchsorted(owners, np.arange(len(keys) + 1))
            limits = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
            found = []
            for low, high in zip(limits[:-1], limits[1:]):
                if high - low > 1:
                    within = ids[first[low] : first[high]]
                    found += [(low + a, low + b) for a, b in _links(within, first[low:high] - first[low], threshold)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(keys[pairs[:, 0]]), pa.array(keys[pairs[:, 1]])], ["a", "b"])

    return compare


def _link(grouped: DataFrame, texts: DataFrame, threshold: float, shingle: int) -> DataFrame:
    rows = grouped.join(texts, "key").select("group", "key", "text").repartition("group").sortWithinPartitions("group")
    return materialize(rows.mapInArrow(_compare(threshold, shingle), "a bigint, b bigint"))


def similar_classes(
    banded: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    threshold: float = THRESHOLD,
    shingle: int = SHINGLE,
    piece: int = PIECE,
) -> DataFrame:
    """Classes of texts joined by a similarity of ``threshold`` or more: (``node``, ``root``), for linked texts only.

    ``banded`` has one row per distinct text: ``key`` and ``bands``, an array
    of numbers; two texts are compared if they share one. ``texts_of`` gets
    the keys to compare (one column, distinct) and returns their (key, text),
    one row each, all with at least one word.
    """
    rows = banded.select("key", F.explode("bands").alias("bucket")).repartition("bucket")
    buckets = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("mark"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    once = buckets.where("n > 1").groupBy("n", "mark", "low", "high").agg(F.min("bucket").alias("bucket"))
    members = rows.join(once.select("bucket", F.ceil(F.col("n") / piece).alias("pieces")), "bucket")
    members = materialize(members.withColumn("piece", F.pmod(F.xxhash64("key"), "pieces")))
    texts = materialize(texts_of(members.select("key").distinct()))
    links = _link(members.select(F.xxhash64("bucket", "piece").alias("group"), "key"), texts, threshold, shingle)
    large = members.where("pieces > 1")
    if large.isEmpty():
        return connected_components(links)

    # Across pieces, texts of a bucket's largest class are linked already; the others still have to meet everyone.
    roots = connected_components(links).withColumnRenamed("node", "key")
    large = large.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    per_class = large.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = per_class.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    apart = large.join(largest, "bucket").where(F.col("root") != F.col("largest"))
    apart = apart.select("bucket", "key", "pieces", F.col("piece").alias("own"))
    meets = apart.select("bucket", "key", "own", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    hosts = apart.select("bucket", "own").distinct()
    everyone = large.select("bucket", "key", "piece").join(hosts, "bucket")
    crossed = everyone.select("bucket", "own", "piece", "key").unionByName(meets.select("bucket", "own", "piece", "key"))
    crossed = crossed.select(F.xxhash64("bucket", "own", "piece").alias("group"), "key").distinct()
    return connected_components(links.unionByName(_link(crossed, texts, threshold, shingle)))
