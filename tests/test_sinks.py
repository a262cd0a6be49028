"""Keyed tables: replays, empty batches, older versions, moved keys and compaction leave the right rows."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sources.sinks import KeyedTable

SCHEMA = "id string, name string, version long, part string"


def keyed(scratch_dir):
    return KeyedTable(os.path.join(scratch_dir, "films"), StructType.fromDDL(SCHEMA), ["id"], ["version"], ["part"])


def rows(spark, table):
    return sorted(tuple(r) for r in table.read(spark).collect())


def test_the_winner_stays_whatever_is_written_again(spark, scratch_dir):
    table = keyed(scratch_dir)
    assert rows(spark, table) == []
    first = spark.createDataFrame([("k1", "a", 1, "p1"), ("k2", "b", 1, "p1"), ("k3", "c", 1, "p2")], SCHEMA)
    newer = spark.createDataFrame([("k2", "b2", 2, "p1")], SCHEMA)
    table.write(first, "batch-0")
    table.write(newer, "batch-1")
    after = [("k1", "a", 1, "p1"), ("k2", "b2", 2, "p1"), ("k3", "c", 1, "p2")]
    assert rows(spark, table) == after
    table.write(newer, "batch-1")
    table.write(first.where(F.lit(False)), "batch-2")
    table.write(spark.createDataFrame([("k2", "stale", 0, "p1")], SCHEMA))
    assert rows(spark, table) == after
    assert rows(spark, table) == sorted(after)
    wanted = spark.createDataFrame([("k3",)], "id string")
    assert [tuple(r) for r in table.read(spark, wanted).collect()] == [("k3", "c", 1, "p2")]


def test_a_partition_can_become_empty(spark, scratch_dir):
    table = keyed(scratch_dir)
    table.write(spark.createDataFrame([("k1", "x", 1, "2024-03-06")], SCHEMA))
    table.write(spark.createDataFrame([("k1", "x2", 2, "2024-03-07")], SCHEMA))
    assert rows(spark, table) == [("k1", "x2", 2, "2024-03-07")]


def test_compaction_replaces_the_writes_before_it(spark, scratch_dir):
    table = keyed(scratch_dir)
    table.write(spark.createDataFrame([("k1", "x", 1, "a"), ("k2", "y", 1, "a")], SCHEMA))
    table.write(spark.createDataFrame([("k1", "x2", 2, "b")], SCHEMA))
    before = rows(spark, table)
    replaced = table.compact(spark)
    assert len(replaced) == 2 and rows(spark, table) == before
    (merged,) = {os.path.join(table.path, name) for name in os.listdir(table.path)} - set(replaced)
    assert sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(merged).collect()) == before


def test_merged_batches_are_read_once_and_change_nothing(spark, scratch_dir):
    table = keyed(scratch_dir)
    for batch in range(7):
        table.merge_batches(spark, batch, every=3)
        new = [(f"k{batch % 4}", f"x{batch}", batch, f"p{batch % 2}"), ("all", f"x{batch}", -batch, "p")]
        if batch != 3:  # a batch without a write
            table.write(spark.createDataFrame(new if batch != 4 else [], SCHEMA), f"batch-{batch}")
    read = {path.split("write=")[1].split("/")[0] for path in table.read(spark).inputFiles()}
    assert read == {"batches-0-2", "batches-3-5", "batch-6"}
    assert rows(spark, table) == [("all", "x0", 0, "p"), ("k0", "x0", 0, "p0"), ("k1", "x5", 5, "p1"), ("k2", "x6", 6, "p0")]
    # A merge that stopped halfway hides nothing.
    before = rows(spark, table)
    os.rename(f"{table.path}/write=batches-0-2/_SUCCESS", f"{scratch_dir}/unfinished")
    assert "batch-0" in {path.split("write=")[1].split("/")[0] for path in table.read(spark).inputFiles()}
    assert rows(spark, table) == before
    # Merging again finishes the folder.
    table.merge_batches(spark, 3, every=3)
    assert os.path.exists(f"{table.path}/write=batches-0-2/_SUCCESS") and rows(spark, table) == before
