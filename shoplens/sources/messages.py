"""Message streams: JSON messages from a broker or from files, decoded with an explicit schema.

The shop's producers publish one JSON object per message. ``read_messages``
opens a topic as a stream of (value, ingest_time) rows: from Kafka when the
connector is on the classpath (``format="kafka"``; ingest_time is the
broker's timestamp), or from text files of one message per line
(``format="text"``; ingest_time is the file's modification time).
``decode_messages`` parses values into typed columns with a given schema,
keeping messages that are not JSON objects as rejected rows with a reason.
``write_messages`` publishes rows as JSON text, to Kafka or to one folder per
topic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BAD_JSON = "bad_json"
CORRUPT = "_corrupt_record"


def read_messages(spark: SparkSession, fmt: str, options: Mapping[str, str], path: str | None = None) -> DataFrame:
    """A stream of (value string, ingest_time timestamp), one row per message."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        # Without stored offsets a new query starts from the latest messages unless told otherwise.
        raw = reader.load()
        return raw.select(F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ingest_time"))
    raw = reader.load(path) if path else reader.load()
    return raw.select(F.col("value"), F.col("_metadata.file_modification_time").alias("ingest_time"))


def text_schema(schema: StructType, keep: tuple[str, ...] = ("ingest_time",)) -> StructType:
    """The same field names as ``schema``, every field a string (values arrive quoted), minus ``keep``."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields if f.name not in keep])


def decode_messages(messages: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows from JSON messages; ``reason`` is ``bad_json`` for values that are not JSON objects.

    Fields are read as text and cast with ``try_cast`` to the schema's types,
    so a quoted number parses and a malformed one becomes null instead of
    failing the batch. ``keep`` names message columns to carry along.
    """
    as_text = StructType(text_schema(schema).fields + [StructField(CORRUPT, StringType(), True)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = messages.withColumn("__m", F.from_json(F.col("value"), as_text, options))
    ok = F.ltrim(F.col("value")).startswith("{") & F.col("__m").isNotNull() & F.col(f"__m.{CORRUPT}").isNull()
    fields = [
        F.col(f"__m.{f.name}").try_cast(f.dataType).alias(f.name)
        for f in schema.fields
        if f.name != "ingest_time"
    ]
    return parsed.select(
        *fields,
        F.col("ingest_time"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit(BAD_JSON)).alias("reason"),
        F.col("value").alias("raw_value"),
        *keep,
    )


def write_messages(rows: DataFrame, fmt: str, options: Mapping[str, str], path: str | None = None):
    """Start a stream that publishes ``rows`` (with a ``topic`` and a ``value`` column) per topic.

    ``kafka``: the connector routes by the topic column. Files: one folder
    per topic under ``path`` (exactly once through the file sink's log).
    Needs ``checkpointLocation`` in ``options``.
    """
    writer = rows.select("topic", "value").writeStream.format(fmt).options(**options)
    if fmt == "kafka":
        return writer.start()
    return writer.partitionBy("topic").start(path)
