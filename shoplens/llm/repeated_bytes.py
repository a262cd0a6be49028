"""Find every byte that lies in a long string occurring more than once, with a distributed suffix array.

Two equal strings are neighbours in the sorted order of all suffixes, so the
longest common prefixes of neighbours show every repeat. Far more suffixes than
fit in memory are ordered by induced sorting:

1. Sample suffixes at anchors, places that the text itself decides: every
   string of ``length`` bytes holds one, and equal strings hold it at the same
   offset. About one place in eighty is an anchor.
2. Anchors go to groups by their first bytes. One alone in its group cannot
   start a repeat and is dropped, as are all but one of the anchors that look
   the same on both sides.
3. Spark sorts the remaining anchors' suffixes; its shuffle and sort work on
   disk and take the place of the priority queue.
4. All other suffixes follow by induction: going one byte to the left, the order
   comes from that byte and the order before, and the common prefixes from the
   smallest one between two neighbours. A suffix leaves as soon as it cannot
   reach ``length`` any more.

A string in very many different surroundings would fill one group. The windows
of such a group are counted one by one instead, which Spark spreads over tasks.
Anchors' surroundings and those windows are compared by 128 bits of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ..sources.storage import materialize, new_run_dir, remove_own_folder
from ..sources.tables import table_path
from .words import ByteSums, _power_tables, mix, slices

LENGTH, HEAD = 200, 40
CROWD = 50_000
FREQUENT_KEYS = 1_000
PIECE_BYTES = 1 << 17
CUT_ROWS = 1_000
_VALUE = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)
ANCHOR = "row long, at long, head long, around long"
CUT = "row long, at long, head long, alone boolean, before long, after long, bytes binary"
RANGES = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


class Reach(NamedTuple):
    """Lengths in bytes: of a repeat, and of the head that an anchor needs; an anchor lies up to ``back`` after its start."""

    length: int
    head: int

    @property
    def back(self) -> int:
        return self.length - self.head


def _byte_sums(data: np.ndarray) -> ByteSums:
    """Hashes of any byte range; unlike those of words, they tell apart upper and lower case."""
    powers, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * powers[:-1], out=total[1:])
    return ByteSums(total, inverse)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _anchors(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, reach: Reach) -> tuple[np.ndarray, ...]:
    """Anchors of the windows at ``starts``: place, text, and hashes of head and surroundings."""
    sums = _byte_sums(data)
    places = np.arange(len(data) - reach.head + 1)
    heads = sums.hashes(places, places + reach.head)
    # The place in the low bits tells where the smallest hash is, and settles ties by the first.
    found = _smallest(heads & ~np.uint64(0xFFFFFFFF) | places.astype(np.uint64), reach.back + 1)
    at = np.unique((found[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    text = np.searchsorted(offsets, at, "right") - 1
    first, last = np.maximum(offsets[text], at - reach.back), np.minimum(offsets[text + 1], at + reach.length)
    sides = ((at - first) * (reach.length + 1) + (last - at)).astype(np.uint64)
    return at, text, heads[at], mix(sums.hashes(first, last) + mix(sides))


def _sample(texts: pa.Array, reach: Reach) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of whole texts as (text, place in it, head, surroundings); long texts are read piece by piece."""
    for first, data, offsets in slices(texts, PIECE_BYTES):
        if len(data) <= 2 * PIECE_BYTES:
            room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
            starts = np.flatnonzero(room >= reach.length)
            if len(starts):
                at, text, head, around = _anchors(data, offsets, starts, reach)
                yield first + text, at - offsets[text], head, around
            continue
        for begin in range(0, len(data) - reach.length + 1, PIECE_BYTES):
            end = min(begin + PIECE_BYTES, len(data) - reach.length + 1)
            # One window earlier, so that an anchor of the piece before is recognised and not given twice.
            earlier = max(begin - 1, 0)
            low, high = max(earlier - reach.back, 0), min(end + reach.back + reach.length, len(data))
            piece = data[low:high]
            at, _, head, around = _anchors(piece, np.array([0, len(piece)]), np.arange(earlier, end) - low, reach)
            new = slice(1 if begin else 0, None)
            yield np.full(len(at), first)[new], at[new] + low, head[new], around[new]


def _sampler(reach: Reach):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for text, at, head, around in _sample(batch.column("text"), reach):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[text], at, head.view(np.int64), around.view(np.int64))],
                    names=["row", "at", "head", "around"],
                )

    return sample


def _matching(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``rows`` to ``facts``, one row per key with ``n``, the number of ``rows`` that have it.

    Keys of more than a thousandth of all rows are fewer than a thousand.
    Those are broadcast, so that a frequent key stays spread over the tasks.
    """
    most = rows.count() // FREQUENT_KEYS
    frequent = F.broadcast(facts.where(F.col("n") > most))
    others = rows.join(frequent, keys, "left_anti").join(facts.where(F.col("n") <= most), keys)
    return rows.join(frequent, keys).unionByName(others)


def _free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished jobs deleted: Spark does so once the driver's JVM has collected their owners."""
    spark.sparkContext._jvm.System.gc()


def _cutter(reach: Reach, text: str):
    """Cut out the surroundings of each wanted anchor: ``back`` bytes before it and ``length`` from it on."""
    span = np.arange(-reach.back, reach.length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            bounds = np.concatenate([[0], np.cumsum(wanted.value_lengths().to_numpy())])
            anchors = pa.RecordBatch.from_struct_array(wanted.flatten())
            rows = np.repeat(batch.column("row").to_numpy(), np.diff(bounds))
            for first, data, offsets in slices(batch.column("doc").field(text), PIECE_BYTES):
                last = first + len(offsets) - 1
                for low in range(bounds[first], bounds[last], CUT_ROWS):
                    part = anchors.slice(low, min(CUT_ROWS, bounds[last] - low))
                    owner = np.searchsorted(bounds, np.arange(low, low + part.num_rows), "right") - 1 - first
                    at = part.column("at").to_numpy()
                    before = np.minimum(at, reach.back)
                    after = np.minimum(np.diff(offsets)[owner] - at, reach.length)
                    inside = (span >= -before[:, None]) & (span < after[:, None])
                    places = np.where(inside, (offsets[owner] + at)[:, None] + span, 0)
                    bytes_ = np.where(inside, data[places], 0).astype(np.uint8)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[low : low + part.num_rows]), *part.columns, pa.array(before), pa.array(after),
                         pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(span)), len(at), [None, pa.py_buffer(bytes_.tobytes())])
                         .cast(pa.binary())],
                        names=["row", *part.schema.names, "before", "after", "bytes"],
                    )

    return cut


def _thinned(common: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Common prefixes of the neighbours that are left when only the places ``kept`` stay."""
    return np.minimum.reduceat(common[: kept[-1] + 1], np.concatenate([[0], kept[:-1] + 1]))


def induce(around: np.ndarray, before: np.ndarray, after: np.ndarray, group: np.ndarray, reach: Reach) -> np.ndarray:
    """Which windows repeat: one row per anchor, one column per number of bytes that the window starts before it.

    Anchors come sorted by group, then by the suffix that starts at the
    anchor. ``common[i]`` is what suffix i shares with the one before it.
    """
    n, back = len(around), reach.back
    repeated = np.zeros((n, back + 1), bool)
    ids = np.arange(n)
    right = around[:, back:]
    differs = right[1:] != right[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), reach.length)
    shared = np.minimum(shared, np.minimum(after[1:], after[:-1]))
    common = np.concatenate([[0], np.where(group[1:] == group[:-1], shared, 0)])
    for step in range(back + 1):
        if step:
            keys = group[ids] * 256 + around[ids, back - step]
            order = np.argsort(keys, kind="stable")
            low, high = order[:-1] + 1, order[1:] + 1
            same = keys[order[1:]] == keys[order[:-1]]
            pairs = np.stack([low[same], high[same]], axis=1).ravel()
            moved = np.zeros(len(ids), np.int64)
            if len(pairs):
                moved[1:][same] = np.minimum.reduceat(np.append(common, 0), pairs)[::2] + 1
            ids, common = ids[order], moved
        best = np.maximum(common, np.append(common[1:], 0))
        repeated[ids[best >= reach.length], step] = True
        kept = np.flatnonzero((best >= reach.head + step) & (before[ids] > step))
        if not len(kept):
            break
        ids, common = ids[kept], _thinned(common, kept)
    return repeated


def _inducer(reach: Reach):
    """Byte ranges that repeat, from anchors sorted by head and suffix."""

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        around = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        before, after, head, row, at = (rows.column(c).to_numpy() for c in ("before", "after", "head", "row", "at"))
        group = np.concatenate([[0], np.cumsum(head[1:] != head[:-1])])
        found = induce(around, before, after, group, reach) & rows.column("alone").to_numpy()[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (i, nearest), (_, farthest) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        start, end = at[i] - farthest + 1, at[i] - nearest + reach.length
        return pa.RecordBatch.from_arrays([pa.array(row[i]), pa.array(start), pa.array(end)], names=["row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            heads = batch.column("head").to_numpy()
            last = int(np.flatnonzero(heads != heads[-1])[-1]) + 1 if (heads != heads[-1]).any() else 0
            if waiting and (last or waiting[-1].column("head")[-1].as_py() != heads[0]):
                # The groups so far are complete; with ``last`` > 0, so is the beginning of this batch.
                yield ranges(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            elif last:
                yield ranges(pa.Table.from_batches([batch.slice(0, last)]))
            waiting.append(batch.slice(last))
        if waiting:
            yield ranges(pa.Table.from_batches(waiting))

    return run


def _counted_windows(anchors: DataFrame, reach: Reach) -> DataFrame:
    """Byte ranges that repeat among anchors of crowded groups: each of their windows is a row of its own.

    A window is told by its group and its distance to the anchor as well: seen from two anchors, it is no repeat of itself.
    """
    window = F.substring("bytes", F.lit(reach.back + 1) - F.col("step"), F.lit(reach.length))
    steps = F.sequence(F.greatest(F.lit(0), reach.length - F.col("after")), F.col("before")).cast("array<int>")
    windows = materialize(
        anchors.select("row", "at", "head", "alone", "bytes", F.explode(steps).alias("step")).select(
            "row", "alone", (F.col("at") - F.col("step")).alias("start"),
            F.xxhash64("head", "step", window).alias("a"), F.xxhash64(window, "step", "head").alias("b"),
        )
    )
    repeated = windows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = _matching(windows, materialize(repeated), ["a", "b"]).where("alone")
    return found.select("row", "start", (F.col("start") + reach.length).alias("end"))


@F.arrow_udf(RANGES)
def _merged(ranges: pa.Array, sizes: pa.Array) -> pa.Array:
    """Ranges of each text in order, overlapping and touching ones joined, none beyond the text."""
    out = []
    for found, size in zip(ranges, sizes.to_pylist()):
        if not found.is_valid:
            out.append([])
            continue
        start, end = (found.values.field(c).to_numpy() for c in ("start", "end"))
        order = np.argsort(start, kind="stable")
        start, end = start[order], np.maximum.accumulate(np.minimum(end[order], size))
        new = np.concatenate([[True], start[1:] > end[:-1]])
        last = np.concatenate([new[1:], [True]])
        out.append([{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[last])])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


@F.arrow_udf(BinaryType())
def without_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text that lie in none of its ranges; null texts have none."""
    out = []
    for text, found in zip(texts, ranges.to_pylist()):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        cuts = [0, *(x for r in found for x in (r["start"], r["end"])), len(data)]
        out.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
    return pa.array(out, pa.binary())


def find_repeats(
    docs: DataFrame, text: str = "text", into: str = "repeats", length: int = LENGTH, head: int = HEAD, crowd: int = CROWD
) -> DataFrame:
    """Add ``into``: the byte ranges [start, end) of each text covered by strings that start anywhere else, too.

    Strings are ``length`` UTF-8 bytes long, lie within one text, and may
    repeat in another text or further on in the same one, overlapping included.
    Ranges are maximal and in order. Null, empty and shorter texts have none.
    All rows, repeated ones included, and all other columns stay; one named like
    ``into`` is replaced. ``head`` sets how many bytes anchors share at least, and
    ``crowd`` the size from which a group is counted window by window.
    """
    reach = Reach(length, head)
    spark, stored = docs.sparkSession, new_run_dir(docs.sparkSession, "documents")
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    keyed.write.option("compression", "zstd").parquet(stored)
    keyed = spark.read.schema(keyed.schema).parquet(stored)
    texts = keyed.select("row", F.col("doc")[text].alias("text"))
    all_anchors = new_run_dir(spark, "anchors")
    texts.mapInArrow(_sampler(reach), ANCHOR).write.parquet(all_anchors)
    anchors = spark.read.schema(ANCHOR).parquet(all_anchors)
    rows = F.count(F.lit(1)).alias("n")
    groups = materialize(anchors.groupBy("head").agg(rows).where("n > 1"))
    grouped = materialize(_matching(anchors, groups, ["head"]).drop("n"))
    remove_own_folder(spark, all_anchors)
    _free_shuffles(spark)
    looks = materialize(grouped.groupBy("head", "around").agg(rows, F.min("row").alias("row"), F.min_by("at", "row").alias("at")))
    # Anchors that look the same on both sides: all they see repeats.
    twins = _matching(grouped, looks.where("n > 1").select("head", "around", "n"), ["head", "around"])
    start = F.greatest(F.col("at") - reach.back, F.lit(0))
    found = materialize(twins.select("row", start.alias("start"), (F.col("at") + length).alias("end")))
    # Groups that hold different looks: one anchor of each is compared.
    mixed_groups = materialize(looks.groupBy("head").agg(rows).where("n > 1"))
    mixed = materialize(_matching(looks.select("head", "row", "at", (F.col("n") == 1).alias("alone")), mixed_groups, ["head"]))
    _free_shuffles(spark)

    def cut_out(anchors: DataFrame) -> DataFrame:
        wanted = anchors.groupBy("row").agg(F.collect_list(F.struct("at", "head", "alone")).alias("wanted"))
        # Whole documents, so that Spark shuffles them once for this join and the last.
        return keyed.join(wanted, "row").mapInArrow(_cutter(reach, text), CUT)

    crowded = F.col("n") > crowd
    suffix = F.substring("bytes", reach.back + 1, length)
    queue = cut_out(mixed.where(~crowded)).repartition("head").sortWithinPartitions("head", suffix, "after")
    found = found.unionByName(queue.mapInArrow(_inducer(reach), "row long, start long, end long"))
    if not mixed_groups.where(crowded).isEmpty():
        found = found.unionByName(_counted_windows(cut_out(mixed.where(crowded)), reach))
    ranges = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    size = F.coalesce(F.octet_length(F.col("doc")[text]), F.lit(0))
    return keyed.join(ranges, "row", "left").withColumn("merged", _merged("ranges", size)).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c != into], F.col("merged").alias(into)
    )


def document_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each of ``documents`` repeats in strings of 200 bytes, and the digest of the rest."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_repeats(docs)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(without_ranges("text", "repeats"), 256).alias("kept_sha256"),
    )
