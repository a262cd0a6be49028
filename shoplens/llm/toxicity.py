"""Toxicity scores that do not hang on which group a text mentions.

A logistic model over the words of a text and their beginnings (which stand
in for stems, so inflected forms share evidence). Training pairs each
labelled text with a counterfactual: the same text with its identity terms
swapped for others of their kind or, if it names none, with one mentioned.
The loss adds the squared change of the score between the two, so a group's
name cannot carry weight of its own, and neutral mentions do not read as
toxic.

The model is fitted on a bounded sample of labelled texts; everything else,
scoring above all, covers every text from its first to its last word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path
from .words import ByteSums, slices, word_limits

#: Names of people and groups, by kind; terms of one kind can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender people"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
MAX_ROWS = 20_000
MAX_FEATURES = 4_000
STEM_BYTES = (4, 5, 6, 7)
PENALTY = 1.0
RIDGE = 1e-3


class Model(NamedTuple):
    """``features`` in ascending order, the weight of each, and the score's intercept (log odds)."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _feature_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first text, number of texts, and (feature, text) of every word and word beginning."""
    for start, data, offsets in slices(texts):
        first, last = word_limits(data, offsets)
        sums = ByteSums.of(data)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(first, offsets)))
        values, owners = [sums.hashes(first, last)], [owner]
        for n in STEM_BYTES:
            longer = last - first > n
            values.append(sums.hashes(first[longer], first[longer] + n) ^ np.uint64(n))
            owners.append(owner[longer])
        yield start, len(offsets) - 1, np.concatenate(values), np.concatenate(owners)


def _distinct(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text, in ascending order."""
    found = []
    for _, n, values, owners in _feature_runs(texts):
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        values, owners = values[new], owners[new]
        found += np.split(values, np.searchsorted(owners, np.arange(1, n)))
    return found


def swap_terms(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next of its kind; one is mentioned if there is none."""
    after = {kind[i].lower(): kind[(i + 1) % len(kind)] for kind in terms for i in range(len(kind))}
    if not after:
        return text
    longest_first = "|".join(map(re.escape, sorted(after, key=len, reverse=True)))
    swapped, n = re.subn(rf"\b(?:{longest_first})\b", lambda m: after[m[0].lower()], text, flags=re.IGNORECASE)
    names = list(after)
    return swapped if n else f"{text} {names[len(text) % len(names)]}"


def _features(terms: tuple[tuple[str, ...], ...]):
    """An Arrow function over (label, text): each text's features, and which a swap of its identity terms removes and adds."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 250):  # small parts: a text has several features per word
                part = whole.slice(first, 250)
                swapped = pa.array([swap_terms(t.as_py(), terms) for t in part["text"]], pa.string())
                columns: list[list[np.ndarray]] = [[], [], []]
                for before, after in zip(_distinct(part["text"]), _distinct(swapped)):
                    columns[0].append(before.view(np.int64))
                    columns[1].append(np.setdiff1d(before, after, assume_unique=True).view(np.int64))
                    columns[2].append(np.setdiff1d(after, before, assume_unique=True).view(np.int64))
                lists = [pa.array(c, pa.list_(pa.int64())) for c in columns]
                yield pa.RecordBatch.from_arrays([part["label"], *lists], ["label", "has", "loses", "gains"])

    return features


def fit_weights(
    rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, n: int,
    penalty: float = PENALTY, ridge: float = RIDGE, steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise log loss + ``penalty`` * mean squared score change + ridge.

    ``rows`` and ``swapped`` hold each text's present features (indices below
    ``n``) before and after the swap. Accelerated gradient descent over
    features scaled by how rare they are; the step size comes from the
    largest curvature, found by power iteration. The loss is convex.
    """
    m = len(rows)

    def pairs(lists):  # (text, feature) of every present feature; feature n is the intercept
        texts = np.repeat(np.arange(m), [len(x) + 1 for x in lists])
        return texts, np.concatenate([np.append(x, n) for x in lists]).astype(int)

    (r, c), (rs, cs) = pairs(rows), pairs(swapped)
    scale = 1 / np.sqrt((np.bincount(c, minlength=n + 1) + np.bincount(cs, minlength=n + 1)) / m + 1 / m)
    held = np.append(np.full(n, ridge), 0.0) * scale**2

    def scores(v):
        before = np.bincount(r, (scale * v)[c], m)
        return before, np.bincount(rs, (scale * v)[cs], m) - before

    def slope(error, change):  # of the loss, given each text's error and score change
        pull = 2 * penalty * change
        return scale * (np.bincount(c, (error - pull)[r], n + 1) + np.bincount(cs, pull[rs], n + 1)) / m

    v, most = np.ones(n + 1), 1.0
    for _ in range(50):
        before, change = scores(v / np.linalg.norm(v))
        v = slope(before / 4, change) + held * v / np.linalg.norm(v)
        most = np.linalg.norm(v)
    now = ahead = np.zeros(n + 1)
    turn = 0
    for _ in range(steps):
        before, change = scores(ahead)
        gradient = slope(1 / (1 + np.exp(-np.clip(before, -30, 30))) - labels, change) + held * ahead
        after = ahead - gradient / (1.1 * most)
        turn = 0 if gradient @ (after - now) > 0 else turn + 1  # going uphill drops the momentum
        now, ahead = after, after + turn / (turn + 3) * (after - now)
    weights = scale * now
    return weights[:n], float(weights[n])


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_features: int = MAX_FEATURES,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    penalty: float = PENALTY,
) -> Model:
    """Fit the model on all ``labelled`` rows (``text`` and a 0/1 ``label``), a bounded sample that the caller picks.

    Rows without a label or text are left out. Feature counts are summed on
    the executors; the driver sees only the ``max_features`` features that
    tell the labels apart best, and which of them each training text has.
    Without rows of both labels the model gives every text the same score.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.where("text is not null and label in (0, 1)")
    features = "label int, has array<bigint>, loses array<bigint>, gains array<bigint>"
    rows = materialize(rows.select("label", "text").mapInArrow(_features(terms), features))
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 10.0 if n and toxic == n else -10.0)
    counts = rows.select("label", F.explode("has").alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("in_toxic"), F.count(F.lit(1)).alias("in_all")
    )
    expected = F.col("in_all") * F.lit(toxic / n)
    strength = F.pow(F.abs(F.col("in_toxic") - expected) - 0.5, F.lit(2.0)) / (expected * F.lit(1 - toxic / n))
    best = counts.where("in_all >= 3").orderBy(strength.desc(), "feature").limit(max_features)
    known = np.sort(np.array([r.feature for r in best.select("feature").collect()], np.int64).view(np.uint64))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has, loses, gains = (
                [np.isin(known, x.astype(np.int64).view(np.uint64)) for x in batch[c].to_numpy(zero_copy_only=False)]
                for c in ("has", "loses", "gains")
            )
            before = [np.flatnonzero(x) for x in has]
            after = [np.flatnonzero(x & ~y | z) for x, y, z in zip(has, loses, gains)]
            lists = (pa.array(x, pa.list_(pa.int64())) for x in (before, after))
            yield pa.RecordBatch.from_arrays([batch["label"], *lists], ["label", "before", "after"])

    told = rows.mapInArrow(present, "label int, before array<bigint>, after array<bigint>").toArrow()
    before, after = (told[x].combine_chunks().to_numpy(zero_copy_only=False) for x in ("before", "after"))
    labels = told["label"].to_numpy().astype(float)
    weights, intercept = fit_weights(list(before), list(after), labels, len(known), penalty)
    return Model(known, weights, intercept)


def toxicity_score(spark: SparkSession, model: Model, text: str = "text") -> Column:
    """Score from 0 to 1 of the texts in a column; higher is likelier toxic. Null and empty texts have no features."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights, intercept = shared.value
        near = np.zeros(1 << 20, bool)  # rules out most features with one look
        near[features >> np.uint64(44)] = True
        for texts in batches:
            total = np.full(len(texts), intercept)
            for start, n, values, owners in _feature_runs(texts) if len(features) else ():
                maybe = near[values >> np.uint64(44)]
                values, owners = values[maybe], owners[maybe]
                at = np.minimum(np.searchsorted(features, values), len(features) - 1)
                known = features[at] == values
                pairs = np.unique(owners[known] * len(features) + at[known])
                total[start : start + n] += np.bincount(pairs // len(features), weights[pairs % len(features)], n)
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all keys, by checksum: their labels are never trained on."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0


def train_on_labels(spark: SparkSession, root: str, max_rows: int = MAX_ROWS) -> Model:
    """Fit on ``labels`` joined to ``documents``, without the held-out fifth.

    The labelled rows to learn from are picked by a hash of their id; there
    are at most ``max_rows`` (id, label) pairs, so they are sent to the tasks
    that read the documents.
    """
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out() & F.col("toxic").isNotNull())
    picked = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return train(docs.join(F.broadcast(picked), "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each of ``documents``, with whether its label was kept from training."""
    model = train_on_labels(spark, root)
    docs = spark.read.parquet(table_path(root, "documents"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(spark: SparkSession, docs: DataFrame, model: Model, text: str = "text", most: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``most`` or more; the columns stay as they are."""
    return docs.withColumn("_toxicity", toxicity_score(spark, model, text)).where(F.col("_toxicity") < most).drop("_toxicity")
