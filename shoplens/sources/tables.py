"""Readers for the shop's tables, batch and streaming, always with an explicit schema.

A table lives as Parquet under a root folder, one entry per table name
(``<root>/<name>.parquet``, a file or a folder of part files). Streams read the
same entries through Spark's file source; the folder is the source and a name
filter picks the table, so new part files dropped next to it arrive as new
micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, pruned and pushed down by Spark)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Open one table as a streaming source.

    ``<root>/<name>.parquet`` may be a single file or a folder of files; in
    the folder case every file is a unit of arrival, taken in name order, so a
    producer that writes files named by arrival time replays in arrival order.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A lone file: watch its folder and keep only this table's file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
