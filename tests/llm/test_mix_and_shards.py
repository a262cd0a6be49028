"""Source targets against a step-by-step reshare, and the promises of mixing and sharding."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm.mixing import emit_copies, mix_sources, source_targets, word_count
from shoplens.llm.numbering import number_rows
from shoplens.llm.sharding import assign_shards


def _reshare(sizes, weights, share, most):
    """Hand out by weight again and again, setting aside each source that is full."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, free = share * sum(sizes.values()), {}, set(names)
    while True:
        level = left / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over


def test_targets_equal_step_by_step_reshare(spark):
    rng = random.Random(3)
    for _ in range(3):
        sizes = {f"s{i}": rng.randrange(0, 2_000) for i in range(7)} | {None: 500, "é": 40}
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(_reshare(sizes, (5, 2, 1), 1.5, 2))


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * int(rng.paretovariate(1.2) * 5)) for i in range(3_000)]
    docs = spark.createDataFrame([*rows, (9_999, "b", None)], "doc_id long, source string, text string").withColumn("target", F.lit("kept"))
    mixed = mix_sources(docs, "doc_id", "source", word_count(F.col("text")))
    taken = defaultdict(int)
    found = mixed.collect()
    for r in found:
        taken[r.source] += r.mix.copies * r.mix["size"]
        assert 0 <= r.mix.copies <= 2 and r.target == "kept"
    largest = max(r.mix["size"] for r in found)
    assert all(abs(taken[r.source] - r.mix.target) <= largest for r in found)
    again = mix_sources(docs.repartition(5), "doc_id", "source", word_count(F.col("text"))).collect()
    assert {r.doc_id: r.mix.copies for r in again} == {r.doc_id: r.mix.copies for r in found}
    copies = emit_copies(mixed)
    assert copies.columns == docs.columns and copies.count() == sum(r.mix.copies for r in found)


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = spark.createDataFrame([(i % 3 or None, i // 7) for i in range(500)], "g int, x int")
    found = defaultdict(list)
    for r in number_rows(rows, "g", [F.desc("x")], "at").collect():
        found[r.g].append((r.at, -r.x))
    assert all([at for at, _ in sorted(v)] == list(range(len(v))) for v in found.values())
    assert all([x for _, x in sorted(v)] == sorted(x for _, x in v) for v in found.values())


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(20_000).withColumn("id", F.when(F.col("id") > 5, F.col("id")))
    both = assign_shards(assign_shards(keys, "id", [1, 2, 0, 1]), "id", [1, 2, 0, 1, 1], "grown").collect()
    assert all(r.grown in (r.shard, 4) for r in both)
    counts = Counter(r.shard for r in both)
    assert set(counts) == {0, 1, 3} and abs(counts[1] - 10_000) < 400
    assert abs(sum(r.grown == 4 for r in both) - 4_000) < 300
    with pytest.raises(ValueError):
        assign_shards(keys, "id", [0.0])
