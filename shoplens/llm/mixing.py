"""Mix document sources to target weights by systematic sampling.

Each source gets a target size. Its documents all expect the same number of
copies, target / size of the source; the running sum of expected copies plus
one random offset per source gives each document one copy for every whole
number it crosses. So a document gets its expectation rounded down or up, and
the source comes out near its target. Documents run from the largest to the
smallest, which keeps the error of the total below one large document.

Everything is built-in DataFrame work: a source with a third of all rows is
numbered over many tasks, and only one row per source is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize
from ..sources.tables import table_path
from .numbering import number_rows

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0


def word_count(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space characters; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Target size of every source of ``sized`` (columns ``source``, ``size``).

    Sources in code-point order, null last, take ``weights`` in turn. They
    split ``share`` times the total size by weight; a source that would get
    more than ``most`` times its own size stops there and the others split
    the rest by weight, until none is above. With the sources in the order in
    which they fill up, the full ones are those before the first level that
    fits, so one pass over the sources finds the level. ``share`` may not
    exceed ``most``.
    """
    if share > most:
        raise ValueError("share must not exceed most: the sources cannot hold it")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    ranked = (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(given, F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1))
        .withColumn("full", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("full") / F.col("weight"))
    )
    filling = Window.partitionBy(F.lit(0)).orderBy("full_at", "source_no")
    held = F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(float(share))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        ranked.withColumn("level", (total - held) / open_weight)
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(whole))
        .withColumn("target", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
        .select("source", "source_no", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    key: str,
    source: str,
    size: Column,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 0,
    into: str = "mix",
) -> DataFrame:
    """Add ``into``, a struct of ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    Rows are taken in order of size and then of a hash of ``key``, so reruns
    agree. A null source is a source; rows of size 0 add nothing, and a source
    of only such rows gets no copies. No row gets more than ``most`` copies,
    rounded up. Other columns stay, whatever their names.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != into]).alias("row"),
        F.col(source).alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), key).alias("pick"),
    )
    # Stored first, so that Spark knows how small it is and need not shuffle the rows to join it.
    targets = materialize(source_targets(rows, weights, share, most).withColumnRenamed("source", "name"))
    rated = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    numbered = number_rows(rated, "source_no", [F.desc("size"), F.col("pick")], "before")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor((F.col("before") + 1) * rate + offset) - F.floor(F.col("before") * rate + offset)
    return numbered.select(
        "row.*", F.struct("size", "source_size", "target", crossed.cast("int").alias("copies")).alias(into)
    )


def emit_copies(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """Each row of a mix as often as it was taken, without the ``mix`` column."""
    taken = F.explode(F.array_repeat(F.lit(1), F.col(mix)["copies"]))
    return mixed.withColumn(mix, taken).drop(mix)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each of ``documents``, with its source's size and target."""
    docs = spark.read.parquet(table_path(root, "documents"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized, "doc_id", "source", F.col("size"))
    taken = F.col("mix.copies") * F.col("size")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"), "source", "mix.copies")
