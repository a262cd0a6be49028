"""Table writes: keyed tables kept as a log of writes, derived tables and quarantines.

A ``KeyedTable`` shows one row per key, the winner by the job's ordering.
Writes only add files, whatever the table's size: nothing stored is read or
rewritten, so a write that stops halfway loses nothing, a key may move to
another partition, and writing a batch twice, or an older version after a
newer one, changes nothing. The winner is picked when the table is read.
``compact`` merges the writes so far, to keep reads cheap. Live jobs merge
their own batches as they go: every ``MERGE_EVERY`` batches become one folder
named after them, and readers then pass over the single ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.ranking import first_per_key, latest_per_key
from .storage import partition_values, path_exists


MERGE_EVERY = 50


@dataclass(frozen=True)
class KeyedTable:
    """Rows of ``schema`` at ``path``, one per ``keys``, in folders by ``partition_by``.

    keep="latest": the greatest (order_by, rest of row) wins; keep="first": the smallest.
    Name the partition columns among the keys when the key decides them:
    filters on them then skip the other folders.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    order_by: Sequence[str]
    partition_by: Sequence[str]
    keep: str = "latest"

    def write(self, rows: DataFrame, name: str | None = None) -> None:
        """Add ``rows``. A micro-batch gives its own ``name``, so that a rerun replaces what it wrote before."""
        parts = [F.col(c) for c in self.partition_by]
        (
            rows.select(*self.schema.names)
            .hint("rebalance", *parts)  # few files per folder; a large folder still uses many tasks
            .write.mode("overwrite")
            .partitionBy(*self.partition_by)
            .parquet(f"{self.path}/write={name or uuid.uuid4().hex}")
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch; if the batch runs again, they replace what it wrote before."""
        self.merge_batches(rows.sparkSession, batch_id)
        self.write(rows, f"batch-{batch_id}")

    def merge_batches(self, spark: SparkSession, batch_id: int, every: int = MERGE_EVERY) -> None:
        """At the start of each ``every``-th micro-batch, merge the ``every`` batches before it into one folder.

        Those are complete by then and never run again. Each row is merged once, whatever the table's size.
        """
        if batch_id == 0 or batch_id % every:
            return
        merged = f"batches-{batch_id - every}-{batch_id - 1}"
        folders = [f"{self.path}/write=batch-{i}" for i in range(batch_id - every, batch_id)]
        folders = [f for f in folders if path_exists(spark, f)]
        if folders and not path_exists(spark, f"{self.path}/write={merged}/_SUCCESS"):
            self.write(self._winners(self._stored(spark, folders)), merged)

    def _current(self, spark: SparkSession) -> list[str]:
        """Folders to read: all writes but the batches that have been merged."""
        names = partition_values(spark, self.path, "write")
        merged = set()
        for name in names:
            if name.startswith("batches-") and path_exists(spark, f"{self.path}/write={name}/_SUCCESS"):
                first, last = map(int, name.split("-")[1:])
                merged |= {f"batch-{i}" for i in range(first, last + 1)}
        return [f"{self.path}/write={name}" for name in names if name not in merged]

    def read(self, spark: SparkSession, wanted: DataFrame | None = None) -> DataFrame:
        """The table; with ``wanted``, only the keys whose columns are found there."""
        rows = self._stored(spark, self._current(spark))
        if wanted is not None:
            rows = rows.join(wanted, wanted.columns, "left_semi")
        return self._winners(rows)

    def compact(self, spark: SparkSession) -> list[str]:
        """Merge the finished writes into one; returns the folders it replaces.

        The table is the same with or without them, so their owner may delete
        them once no reader is left that listed them before.
        """
        folders = [f"{self.path}/write={name}" for name in partition_values(spark, self.path, "write")]
        finished = [f for f in folders if path_exists(spark, f"{f}/_SUCCESS")]
        if finished:
            self.write(self._winners(self._stored(spark, finished)))
        return finished

    def _stored(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return stored.select(*self.schema.names)

    def _winners(self, rows: DataFrame) -> DataFrame:
        pick = latest_per_key if self.keep == "latest" else first_per_key
        return pick(rows, self.keys, self.order_by)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the table at ``path`` with ``df``, one folder per partition value."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def append_quarantine(rejects: DataFrame, path: str) -> None:
    """Keep rejected rows, with their reason, for inspection and replay."""
    rejects.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (derived tables recomputed for touched keys)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


MISSING_ORDER = "missing_write_order"


def load_documents(
    spark: SparkSession,
    writes: DataFrame,
    path: str,
    id_col: str,
    seq_col: str,
    buckets: int = 16,
) -> dict:
    """Bulk-load documents into a keyed index table; returns the table, the item count and the failed items.

    A write with an id replaces the document with that id when it is the
    later write (by ``seq_col``); a write without an id adds a document of
    its own, keyed by its write order. Writes without a write order cannot be
    placed and come back in ``failed`` with a reason. The table is bucketed
    by a hash of the key, so loading the same writes again changes nothing.
    """
    failed = writes.where(F.col(seq_col).isNull()).withColumn("reason", F.lit(MISSING_ORDER))
    ok = writes.where(F.col(seq_col).isNotNull())
    key = F.coalesce(F.col(id_col), F.col(seq_col).cast("string"))
    docs = ok.withColumns(
        {
            "auto_seq": F.when(F.col(id_col).isNull(), F.col(seq_col)),
            "bucket": F.pmod(F.xxhash64(key), F.lit(buckets)),
        }
    )
    table = KeyedTable(path, docs.schema, [id_col, "auto_seq", "bucket"], [seq_col], ["bucket"])
    table.write(docs)
    return {"table": table, "items": ok.count(), "failed": failed}
