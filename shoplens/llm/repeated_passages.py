"""Passages that repeat word for word anywhere in a corpus, within lines or across them.

A passage of ``n`` words is found in two steps. First each text gives the
hashes of some shorter word runs, chosen by their hashes alone: every window
of ``n`` words names the run in it with the smallest hash, so two copies of
a window name the same one. Then only the windows whose run occurs more than
once are hashed and counted. They travel together with the run they name and
come back as one range, since a shuffle of single windows would take several
times the room of the texts. Overlapping repeated windows join into
stretches, exact to the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import ByteSums, runs, slices, word_limits, words_of

WINDOWS = "array<struct<run:bigint,from:int,windows:array<bigint>,places:array<int>,last_places:array<int>>>"


def _named_runs(ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of about two thirds of ``n`` words, and the place of the run that each window of ``n`` words names."""
    length = max(1, 2 * n // 3)
    found = runs(ids, length)
    least = np.lib.stride_tricks.sliding_window_view(found, n - length + 1).argmin(axis=1)
    return found, least + np.arange(len(least))


def _chosen(n: int):
    """Hash and first word of the runs that the windows of each text name."""

    def choose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            starts, hashes, sizes = [], [], np.zeros(len(texts), np.int64)
            for words in words_of(texts):
                for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    if high - low >= n:
                        found, named = _named_runs(words.ids[low:high], n)
                        at = np.unique(named)
                        starts.append(at.astype(np.int32))
                        hashes.append(found[at].view(np.int64))
                        sizes[words.first + i] = len(at)
            rows = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int32), *starts])), pa.array(np.concatenate([np.zeros(0, np.int64), *hashes]))],
                names=["start", "run"],
            )
            yield pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), rows)

    return F.arrow_udf(choose, "array<struct<start:int,run:bigint>>").asNondeterministic()


def _windows(n: int):
    """The windows of ``n`` words that name one of the given runs, by run, with the lines they begin and end on.

    Windows that name the same run follow each other, so the first one's place (``from``) tells all.
    """

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            texts, given = rows.field("text"), rows.field("starts")
            parts, heads, sizes, total = [np.zeros((3, 0), np.int64)], [np.zeros((3, 0), np.int64)], [], 0
            for number, data, offsets in slices(texts):
                first, last = word_limits(data, offsets)
                ids, lines = ByteSums.of(data).hashes(first, last), np.cumsum(data == 10)
                bounds = np.searchsorted(first, offsets)
                for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                    found, named = _named_runs(ids[low:high], n)
                    at = np.flatnonzero(np.isin(named, given[number + i].values.to_numpy()))
                    heads_at = np.flatnonzero(np.diff(named[at], prepend=-1))
                    place = lines[first[low:high]] - (lines[offsets[i] - 1] if offsets[i] else 0)
                    parts.append(np.stack([runs(ids[low:high], n)[at].view(np.int64), place[at], place[at + n - 1]]))
                    heads.append(np.stack([found[named[at[heads_at]]].view(np.int64), at[heads_at], total + heads_at]))
                    sizes.append(len(heads_at))
                    total += len(at)
            window, place, last_place = np.concatenate(parts, axis=1)
            run, start, limits = np.concatenate(heads, axis=1)
            limits = pa.array(np.append(limits, total).astype(np.int32))
            lists = [pa.ListArray.from_arrays(limits, pa.array(x)) for x in (window, place.astype(np.int32), last_place.astype(np.int32))]
            found = pa.StructArray.from_arrays(
                [pa.array(run), pa.array(start.astype(np.int32)), *lists], names=["run", "from", "windows", "places", "last_places"]
            )
            yield pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), found)

    return F.arrow_udf(cut, WINDOWS).asNondeterministic()


def repeated_passages(docs: DataFrame, n: int) -> DataFrame:
    """Stretches of ``docs`` (``id``, ``text``) made of windows of ``n`` words that occur more than once.

    One row per stretch: ``id``, ``start`` (its first word, from 0),
    ``n_words``, the lines it begins and ends on (``place``, ``last_place``),
    where its first window occurs first (``first_id``, ``first_place``), how
    often its most frequent window occurs (``cluster_size``), and ``removed``:
    false where the windows occur for the first time.
    """
    rows = docs.where(F.length("text") >= 2 * n - 1).select("id", "text", F.xxhash64("text").alias("key"))
    chosen = rows.select("id", "key", F.explode(_chosen(n)("text")).alias("at")).select("id", "key", "at.*")
    shared = chosen.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("run"))).where("n > 1")
    starts = shared.groupBy(F.col("id").alias("of"), F.col("key").alias("of_key")).agg(F.collect_set("start").alias("starts"))
    around = rows.join(starts, (F.col("key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of")))
    by_run = around.select("id", "key", F.explode(_windows(n)(F.struct("text", "starts"))).alias("at")).select("id", "key", "at.*")
    windows = by_run.repartition("run").select("*", F.posexplode("windows").alias("i", "window"))
    windows = windows.select(
        "id", "key", "run", "from", "window", (F.col("from") + F.col("i")).alias("start"),
        F.col("places")[F.col("i")].alias("place"), F.col("last_places")[F.col("i")].alias("last_place"),
    )
    same = Window.partitionBy("run", "window")  # equal windows name the same run, so they are in one partition already
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key", "start", "place")).over(same)
    found = windows.select("*", F.count(F.lit(1)).over(same).alias("n"), first.alias("first")).where("n > 1")
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key")) & (F.col("start") == F.col("first.start"))
    # Windows that name one run overlap, so they belong to one stretch.
    ranges = found.withColumn("removed", ~is_first).groupBy("run", "from", "id", "key", "removed").agg(
        F.min("start").alias("start"), F.max("start").alias("last"), F.min("place").alias("place"), F.max("last_place").alias("last_place"),
        F.min_by("first", "start").alias("first"), F.max("n").alias("n"),
    )
    ranges = ranges.select("id", "key", "removed", "start", "last", "place", "last_place", "first.id", "first.place", "n")
    ranges = ranges.toDF("id", "key", "removed", "start", "last", "place", "last_place", "first_id", "first_place", "n")
    in_text = Window.partitionBy("id", "key", "removed").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("last").over(in_text) >= n, F.lit(True))
    ranges = ranges.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(in_text))
    return ranges.groupBy("id", "key", "removed", "stretch").agg(
        F.min("start").alias("start"), (F.max("last") - F.min("start") + n).cast("long").alias("n_words"),
        F.min("place").alias("place"), F.max("last_place").alias("last_place"),
        F.min_by("first_id", "start").alias("first_id"), F.min_by("first_place", "start").alias("first_place"),
        F.max("n").alias("cluster_size"),
    ).drop("key", "stretch")


def without_parts(text: str, lines: list[int], passages: list[tuple[int, int]]) -> str:
    """``text`` without whole ``lines`` and without ``passages`` given as (first word, number of words)."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    begins = np.concatenate([[0], ends, [len(data)]])
    keep = np.ones(len(data), bool)
    first, last = word_limits(data, np.array([0, len(data)]))
    for start, n in passages:
        stop = first[start + n] if start + n < len(first) else len(data)
        keep[first[start] : stop] = False
        breaks = np.flatnonzero(data[last[start + n - 1] : stop] == 10)
        if len(breaks) and first[start] not in begins:
            keep[last[start + n - 1] + breaks[-1]] = True  # what stays before and after was on different lines
    for line in lines:
        keep[begins[line] : begins[line + 1]] = False
    rest = data[keep].tobytes().decode()
    return rest if keep.all() or keep[-1] else rest.removesuffix("\n")
