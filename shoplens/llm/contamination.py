"""Find and remove documents that repeat benchmark text word for word.

Documents are cut into shards (slices of an Arrow batch). Each shard's
suffixes - the word runs that start at every place - are sorted into a suffix
array, and every benchmark suffix is looked up in it by binary search. The
range found holds all places where the shard repeats that suffix for a whole
window of words. Overlapping places join into the longest verbatim stretches.

Only suffixes whose next words all occur somewhere in the benchmark enter the
array: the others cannot match any benchmark suffix. The search runs inside
one pass over the documents; no document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path
from .words import Words, words_of

WINDOW = 10
PART_CHARS = 16_000_000
MATCH = "struct<n_words:bigint,stretches:array<struct<start:int,end:int>>,items:array<string>>"


class Suffixes(NamedTuple):
    """Benchmark suffixes of one length: sorted keys, and for each the number of its group of items."""

    length: int
    keys: np.ndarray
    groups: np.ndarray


class Benchmark(NamedTuple):
    vocabulary: np.ndarray
    suffixes: list[Suffixes]
    groups: list[tuple[str, ...]]


def _keys(places: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """The next ``length`` word ids from each place as fixed-width bytes that sort like the words' ids."""
    rows = ids[places[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * length}").ravel()


def prepare(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Benchmark:
    """Index (item id, text) pairs: every window of each item, or the whole item if it is shorter."""
    texts = pa.array([text for _, text in items], pa.string())
    parts = list(words_of(texts, limit=1 << 62))
    words = parts[0] if parts else Words(0, np.zeros(0, np.uint64), np.zeros(1, np.int64))
    vocabulary = np.unique(words.ids)
    ids = np.searchsorted(vocabulary, words.ids) + 1
    by_length: dict[int, dict[bytes, set[int]]] = {}
    for i in range(len(items)):
        first, last = words.bounds[i], words.bounds[i + 1]
        length = int(min(window, last - first))
        if length:
            known = by_length.setdefault(length, {})
            for key in _keys(np.arange(first, last - length + 1), ids, length):
                known.setdefault(bytes(key), set()).add(i)
    groups: dict[tuple[str, ...], int] = {}
    suffixes = []
    for length, known in by_length.items():
        keys = np.array(sorted(known), f"S{4 * length}")
        named = [tuple(sorted({items[i][0] for i in known[bytes(k)]} - {None})) for k in keys]
        suffixes.append(Suffixes(length, keys, np.array([groups.setdefault(g, len(groups)) for g in named])))
    return Benchmark(vocabulary, suffixes, list(groups))


def _repeats(shard: Words, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Which words of the shard lie in a repeated window, and the distinct (text, item group) pairs found, by text."""
    n = len(shard.ids)
    if not benchmark.suffixes:
        return np.zeros(n, bool), np.zeros((2, 0), np.int64)
    near = np.minimum(np.searchsorted(benchmark.vocabulary, shard.ids), len(benchmark.vocabulary) - 1)
    known = benchmark.vocabulary[near] == shard.ids
    ids = np.where(known, near + 1, 0)
    gaps = np.concatenate([[0], np.cumsum(~known)])
    owner = np.repeat(np.arange(len(shard.bounds) - 1), np.diff(shard.bounds))
    opened = np.zeros(n + 1, np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for length, keys, groups in benchmark.suffixes:
        if n < length:
            continue
        starts = np.flatnonzero((gaps[length:] == gaps[:-length]) & (owner[length - 1 :] == owner[: n - length + 1]))
        found = _keys(starts, ids, length)
        order = np.argsort(found, kind="stable")
        array, found = starts[order], found[order]
        low, high = np.searchsorted(found, keys, "left"), np.searchsorted(found, keys, "right")
        hits = high - low
        inside = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        places = array[np.repeat(low, hits) + inside]
        np.add.at(opened, places, 1)
        np.add.at(opened, places + length, -1)
        pairs.append(np.stack([owner[places], np.repeat(groups, hits)]))
    return np.cumsum(opened[:-1]) > 0, np.unique(np.concatenate(pairs, axis=1), axis=1)


def _matcher(shared):
    """An Arrow function of a text column that reports each text's repeated stretches and their items."""

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark: Benchmark = shared.value
        unions: dict[tuple[int, ...], list[str]] = {(): []}
        for texts in batches:
            counts, stretches, items = np.zeros(len(texts), np.int64), [[]] * len(texts), [[]] * len(texts)
            for shard in words_of(texts):
                counts[shard.first : shard.first + len(shard.bounds) - 1] = np.diff(shard.bounds)
                hit, (owners, groups) = _repeats(shard, benchmark)
                for i in np.unique(owners):
                    low, high = shard.bounds[i], shard.bounds[i + 1]
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:high], [False]]))).reshape(-1, 2)
                    stretches[shard.first + i] = [{"start": int(a), "end": int(b)} for a, b in turns]
                    of = tuple(groups[np.searchsorted(owners, i) : np.searchsorted(owners, i, "right")].tolist())
                    if of not in unions:
                        unions[of] = sorted(set().union(*(benchmark.groups[g] for g in of)))
                    items[shard.first + i] = unions[of]
            yield pa.StructArray.from_arrays(
                [
                    pa.array(counts),
                    pa.array(stretches, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=["n_words", "stretches", "items"],
            )

    return F.arrow_udf(match, MATCH).asNondeterministic()


def _joined(stretches: Column) -> Column:
    """Overlapping and touching stretches as one, in order."""
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(stretches), nothing, add)


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    into: str = "matches",
    window: int = WINDOW,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Add ``into``: what each document repeats of ``benchmark`` (columns ``item_id``, ``text``).

    The struct holds ``n_words``; ``stretches``, the word ranges [start, end)
    that lie inside an occurrence of a benchmark window (``window`` words in a
    row, or a whole item of fewer words); and ``items``, the ids, as sorted
    strings, of the items with an occurring window. Null and empty texts have
    no words and match nothing. Repeated item ids count once; an item without
    an id still marks words. All columns of ``docs`` stay, whatever their
    names; one named like ``into`` is replaced.

    Tasks hold the index of at most about ``part_chars`` characters of
    benchmark text (one item, if longer) at a time. A larger benchmark is
    searched in parts, with the documents staged between passes.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where(
        F.length("text") > 0
    )
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_parts = max(1, -(-chars // part_chars))
    spread = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    for part in range(n_parts):
        rows = [(r.item_id, r.text) for r in items.where(spread == part).toLocalIterator()]
        match = _matcher(docs.sparkSession.sparkContext.broadcast(prepare(rows, window)))
        if part == 0:
            docs = docs.withColumn(into, match(text))
            continue
        new = f"{into}_of_part_{part}"
        docs = materialize(docs).withColumn(new, match(text))
        docs = docs.withColumn(
            into,
            F.struct(
                F.col(new)["n_words"].alias("n_words"),
                _joined(F.concat(F.col(into)["stretches"], F.col(new)["stretches"])).alias("stretches"),
                F.array_sort(F.array_union(F.col(into)["items"], F.col(new)["items"])).alias("items"),
            ),
        ).drop(new)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark window; the columns stay as they are."""
    found = match_benchmark(docs, benchmark, text, "_matches", window)
    return found.where(F.size("_matches.stretches") == 0).drop("_matches")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """How much of each of ``documents`` repeats ``benchmark``, and which items."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = match_benchmark(docs, spark.read.parquet(table_path(root, "benchmark")))
    n_hit = F.aggregate("matches.stretches", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "matches.n_words", n_hit.alias("n_hit"), F.col("matches.items").alias("items"),
                        F.col("matches.stretches").alias("stretches")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "stretches",
    )
