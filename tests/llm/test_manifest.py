"""Manifests against hash trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.manifest import build_manifest, document_manifest, fold, record_digest
from tests.conftest import scale_dir


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """Root, and for each leaf the digests of its siblings from the bottom up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            proofs[i] += level[place ^ 1 : (place ^ 1) + 1]
        at = [place // 2 for place in at]
        level = [_hash("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
    return level[0], proofs


def _forest(rows):
    """(root, {key: (leaf, subroot, siblings)}) of (key, group, leaf) rows."""
    groups = {}
    for key, group, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for _, leaf in groups[g]]) for g in names]
    root, above = _tree([subroot for subroot, _ in trees])
    return root, {
        key: (leaf, subroot, proof + above[i])
        for i, (g, (subroot, proofs)) in enumerate(zip(names, trees))
        for (key, leaf), proof in zip(groups[g], proofs)
    }


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, block_levels):
    rng = random.Random(5)
    sizes = {"en": 37, "de": 16, "": 1, None: 3, "é": 9, "z": 2}
    keys = iter(rng.sample(range(1000), sum(sizes.values())))
    rows = [(next(keys), g, _hash(str(rng.random()))) for g, n in sizes.items() for _ in range(n)]
    leaves = spark.createDataFrame(rows, "id long, lang string, leaf string").withColumns({"path": F.lit("x"), "note": F.lit("stays")})
    found = build_manifest(leaves.repartition(5), "id", "lang", block_levels=block_levels)
    root, expected = _forest(rows)
    got = found.proofs.collect()
    assert found.root == root and {r.note for r in got} == {"stays"}
    assert {r.id: (r.leaf, r.subroot, r.path.replace("<", ">").replace(">", "")) for r in got} == {
        k: (leaf, subroot, "".join(siblings)) for k, (leaf, subroot, siblings) in expected.items()
    }
    assert {fold(r.leaf, r.path) for r in got} == {root}
    assert root not in {fold(_hash("altered"), r.path) for r in got}


def test_repeats_null_keys_single_rows_and_no_rows(spark):
    schema = "id long, lang string, leaf string"
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (1, "a", "w")]
    found = build_manifest(spark.createDataFrame(rows, schema), "id", "lang")
    assert found.root == _tree(["y", "w", "x", "x"])[0] and found.proofs.count() == 4
    one = build_manifest(spark.createDataFrame(rows[:1], schema), "id", "lang")
    assert one.root == "x" and [(r.subroot, r.path) for r in one.proofs.collect()] == [("x", "")]
    none = build_manifest(spark.createDataFrame([], schema), "id", "lang")
    assert none.root is None and none.proofs.collect() == []


def test_records_are_hashed_value_by_value(spark):
    row = spark.createDataFrame([(7, None, "é:", "")], "a int, b string, c string, d string")
    assert row.select(record_digest([F.col(c) for c in row.columns])).first()[0] == _hash("1:7-3:é:0:")


def test_audit_finds_exactly_the_altered_documents(spark):
    found = document_manifest(spark, scale_dir("0.001"))
    odd = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    assert found.count() == spark.read.parquet(f"{scale_dir('0.001')}/documents.parquet").count()
    assert found.where(F.col("verified") == odd).isEmpty() and not found.where(odd).isEmpty()
    assert found.where("verified != (folded_root = root)").isEmpty()
