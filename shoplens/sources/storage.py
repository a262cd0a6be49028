"""Where jobs keep their tables, checkpoints and quarantines.

Every job writes below the session's ``spark.checkpoint.dir``: on a cluster
that is the shared folder the cluster names for lineage cuts and streaming
state, so a lost executor or a restarted driver finds it again. Each run of a
job gets its own folder, and a job only ever deletes folders it created in
the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without it
    (one machine, so a local folder is shared by construction) gets a fresh
    temporary folder, set on the session so every job of the session uses it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor and the driver can reach"
            )
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/shoplens/{job}/{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return fs.exists(p)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` among the ``column=value`` folders directly under ``path`` (names only)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return [
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    ]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created in this same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def materialize(df):
    """Compute ``df`` once into a table in the shared folder and read it back, cutting its lineage.

    For intermediate results that later steps read several times: they are
    computed once (one job, unlike an RDD checkpoint, which computes its
    input a second time unless cached), survive the loss of an executor, and
    later stages start from the stored rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Pins:
    """Persist intermediate DataFrames for the span of one unit of work, then release them.

    ``pins(df)`` returns ``df`` persisted; ``release()`` unpersists all of
    them. Used where every read of the pinned data happens before release
    (for example inside one micro-batch), so nothing stays cached after it.
    """

    def __init__(self):
        self._held = []

    def __call__(self, df):
        df = df.persist()
        self._held.append(df)
        return df

    def release(self):
        for df in self._held:
            df.unpersist()
        self._held.clear()
