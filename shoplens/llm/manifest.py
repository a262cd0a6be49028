"""A Merkle manifest of a dataset: one digest that vouches for every record, and a proof for each.

Records are the leaves of one hash tree per group; the groups' roots are the
leaves of a last tree. The trees are evaluated by time-forward processing:
every node has a label, a node's digest is a message to its parent, and a
priority queue hands messages over in the order of their receivers' labels, so
that no tree is ever held whole. A second sweep in reversed order carries the
proofs from the root back down: a node passes on to each child the rest of the
path, which the child completes with its own siblings.

The queue has two levels. Leaves are cut into blocks of neighbours, and within
a block the queue is a heap in one task. Messages that leave a block are rows
of a stored table, which Spark sorts and deals to the tasks of the next level.
A block is a few thousand nodes, so neither a group with most of the records
nor the number of records decides how much a task holds.
"""

from __future__ import annotations

import hashlib
import heapq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.storage import materialize
from ..sources.tables import table_path
from .numbering import number_rows

BLOCK_LEVELS = 12
LEFT, RIGHT = "<", ">"
NODE = "tree string, place long, digest string"
PATH = StructType().add("path", "string").add("subroot", "string")
CHECKED = StructType().add("proof", "string").add("root", "string")


class Manifest(NamedTuple):
    """``proofs`` (the leaves' columns, ``subroot`` and ``path``) and the root over all groups; null without leaves.

    A path names the siblings from the leaf up to the root, each digest
    behind ``<`` if it stands left of the path and ``>`` if right of it. A
    level without a sibling is a lone ``>``.
    """

    proofs: DataFrame
    root: str | None


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of a record's values: each its UTF-8 byte count, ``:`` and the value as text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _sweep_up(leaves: list[str], levels: int) -> list[tuple[tuple[int, int], list[str]]]:
    """Every inner node of a block as (label, its children's digests), in order of labels; the last is the top."""
    queue = [((1, i // 2), i, leaf) for i, leaf in enumerate(leaves)]  # sorted, hence a heap
    done: list[tuple[tuple[int, int], list[str]]] = []
    while queue and levels:
        label = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        done.append((label, received))
        level, i = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, i // 2), i, digest(*received)))
    return done


def _sweep_down(nodes: list[tuple[tuple[int, int], list[str]]], path: str) -> list[str]:
    """The path of each leaf of a block, given that of its top."""
    if not nodes:
        return [path]
    queue = [(-nodes[-1][0][0], 0, path)]
    for (level, i), children in reversed(nodes):
        # Labels of a level leave the first sweep in ascending and this one in descending order.
        _, _, rest = heapq.heappop(queue)
        for side, child in enumerate(children):
            sibling = "".join(children[:side] + children[side + 1 :])
            step = (LEFT if side else RIGHT) + sibling
            heapq.heappush(queue, (1 - level, -(2 * i + side), step + rest))
    return [heapq.heappop(queue)[2] for _ in range(len(queue))][::-1]


def fold(leaf: str, path: str) -> str:
    """The root that a leaf and its path lead to."""
    at = 0
    while at < len(path):
        end = at + 1
        while end < len(path) and path[end] not in (LEFT, RIGHT):
            end += 1
        sibling = path[at + 1 : end]
        leaf = digest(sibling, leaf) if path[at] == LEFT else digest(leaf, sibling)
        at = end
    return leaf


def _levels(n: int, block: int, block_levels: int) -> int:
    """How many levels a block spans: all of them, unless it is its tree's only block."""
    return block_levels if block else (n - 1).bit_length()


def _tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """One node for each block of 2 ** ``block_levels`` neighbours."""

    def top(key: tuple, rows: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        leaves = rows.sort_by("place").column("digest").to_pylist()
        done = _sweep_up(leaves, _levels(len(leaves), block, block_levels))
        found = digest(*done[-1][1]) if done else leaves[0]
        return pa.table({"tree": pa.array([tree], pa.string()), "place": [block], "digest": [found]})

    block = F.shiftright("place", block_levels).alias("block")
    return nodes.select("tree", "place", "digest").groupBy("tree", block).applyInArrow(top, NODE)


def _paths(nodes: DataFrame, tops: DataFrame, block_levels: int) -> DataFrame:
    """Add ``path`` and ``subroot`` to ``nodes``, given those of their blocks' tops."""

    def deliver(key: tuple, rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        leaves = rows.column("digest").to_pylist()
        done = _sweep_up(leaves, _levels(len(leaves), key[1].as_py(), block_levels))
        paths = _sweep_down(done, top.column("path")[0].as_py())
        subroots = pa.array([top.column("subroot")[0].as_py()] * len(leaves), pa.string())
        return rows.append_column("path", pa.array(paths, pa.string())).append_column("subroot", subroots)

    block = F.shiftright("place", block_levels).alias("block")
    return (
        nodes.groupBy("tree", block)
        .cogroup(tops.select("tree", "place", "path", "subroot").groupBy("tree", F.col("place").alias("block")))
        .applyInArrow(deliver, StructType([*nodes.schema, *PATH]))
    )


def _climb(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """``leaves``, then the tops of their blocks, of those tops' blocks and so on, until each tree is one node."""
    levels = [leaves, materialize(_tops(leaves, block_levels))]
    while (levels[-1].agg(F.max("place")).first()[0] or 0) > 0:
        levels.append(materialize(_tops(levels[-1], block_levels)))
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, block_levels: int) -> DataFrame:
    """The lowest of ``levels`` with its paths, given those of the highest."""
    for nodes in reversed(levels[1:-1]):
        tops = materialize(_paths(nodes, tops, block_levels))
    return _paths(levels[0], tops, block_levels)


def build_manifest(
    leaves: DataFrame, key: str, group: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS
) -> Manifest:
    """Hash trees over ``leaves`` (digests in column ``leaf``): one per ``group``, and one over the groups' roots.

    Within a group leaves stand in the order of ``key``, null first; equal
    keys are ordered by digest, so the root does not depend on how rows are
    stored. Repeated rows are leaves of their own. Groups stand in the order
    of their names' bytes, null (a group like any other) first. Two
    neighbours at a time become the SHA-256 of their digests, written as
    hexadecimal text; the last of an odd number is hashed alone. A group of
    one leaf has that leaf as its root. All columns of ``leaves`` stay except
    ones named ``tree``, ``place``, ``digest``, ``subroot`` and ``path``.
    """
    group_name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = leaves.withColumns({"tree": group_name, "digest": F.col(leaf)}).drop("place", "subroot", "path")
    placed = number_rows(named, "tree", [F.col(key).asc_nulls_first(), F.col("digest")], "place")
    groups = _climb(materialize(placed), block_levels)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    above = _climb(materialize(number_rows(roots, "tree", [F.col("of")], "place")), block_levels)
    top = above[-1].first()
    tops = _descend(above, above[-1].select("tree", "place", F.lit("").alias("path"), F.col("digest").alias("subroot")), block_levels)
    tops = tops.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    proofs = _descend(groups, materialize(tops), block_levels)
    return Manifest(proofs.drop("tree", "place", "digest"), top and top["digest"])


@F.arrow_udf(CHECKED)
def _checked(leaves: pa.Array, paths: pa.Array) -> pa.Array:
    """Digest of each leaf's siblings, and the root that the leaf folds to."""
    pairs = list(zip(leaves.to_pylist(), paths.to_pylist()))
    proofs = [digest(path.replace(LEFT, "").replace(RIGHT, "")) for _, path in pairs]
    roots = [fold(leaf, path) for leaf, path in pairs]
    return pa.StructArray.from_arrays([pa.array(proofs, pa.string()), pa.array(roots, pa.string())], ["proof", "root"])


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of ``documents`` by language, and an audit that finds the records altered since.

    The audit alters the length on record of every seventh document (by the
    checksum of its id) and folds each record with its proof.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = record_digest([F.col(c) for c in fields])
    leaves = materialize(docs.select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(chosen, record_digest(altered)).otherwise(leaf).alias("found")
    ))
    proofs, top = build_manifest(leaves, "doc_id", "lang")
    checked = proofs.withColumn("checked", _checked("found", "path"))
    return checked.select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(top).cast("string").alias("root"),
        F.col("checked.proof").alias("proof_sha256"),
        F.col("checked.root").alias("folded_root"),
        (F.col("checked.root") == F.lit(top)).alias("verified"),
    )
