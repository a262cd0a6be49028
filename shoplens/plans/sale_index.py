"""A stored search index over sale details: a day's search reads that day and a few counts.

Relevance scores depend on how common each word is among the sale details of
every day. Those numbers add up over days, so the index keeps them per day and
word, next to the details. A search takes its words' counts from there and reads
the details of the searched day alone. One call answers the whole page: the
total, a page of hits, and how all hits split by gender and by age band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.profile import age_band
from ..functions.text import tokens
from ..operators.relevance import score_bm25, top_page
from ..sources.sinks import overwrite_partitions
from ..sources.storage import materialize, new_run_dir
from ..sources.tables import read_table
from .sales import sale_details, sale_table
from .search import (
    SALE_DAY,
    SALE_KEYWORD,
    SALE_PAGE_SIZE,
    SALE_SEARCH_AGE_BANDS_SQL,
    SALE_SEARCH_GENDER_SPLIT_SQL,
    SALE_SEARCH_HITS_SQL,
    SALE_SEARCH_TOTAL_SQL,
)

COUNT_SCHEMA = "term string, docs bigint, length bigint, dt string"
PAGE_COLUMNS = [
    "section", "item", "lines", "share", "position", "order_id", "sku_name", "sku_price", "user_id", "user_gender",
    "user_age", "score",
]


def word_counts(details: DataFrame) -> DataFrame:
    """Per day and word (``term``) the number of details with it; the null word counts all details and their length."""
    words = details.select("dt", tokens(F.col("sku_name")).alias("words"))
    nothing = F.array(F.lit(None).cast("string"))
    terms = words.select("dt", F.size("words").alias("length"), F.explode(F.concat(F.array_distinct("words"), nothing)).alias("term"))
    length = F.sum(F.when(F.col("term").isNull(), F.col("length")).otherwise(F.lit(0)))
    return terms.groupBy("dt", "term").agg(F.count(F.lit(1)).alias("docs"), length.alias("length"))


class SaleIndex:
    """Sale details and their word counts under ``path``, both in folders by day."""

    def __init__(self, path: str):
        self.details = sale_table(f"{path}/details")
        self.counts = f"{path}/word_counts"

    def add(self, details: DataFrame) -> None:
        """Add or replace sale details, and count the words of the days they belong to again."""
        spark, details = details.sparkSession, materialize(details)
        self.details.write(details)
        days = details.select("dt").distinct()
        overwrite_partitions(word_counts(self.details.read(spark, days)).select("term", "docs", "length", "dt"), self.counts, ["dt"])

    def statistics(self, spark: SparkSession, terms: list[str]) -> Column:
        """Number of details, their mean length, and the number of details with each of ``terms``, over all days."""
        counts = spark.read.schema(COUNT_SCHEMA).parquet(self.counts)
        asked = counts.where(F.col("term").isNull() | F.col("term").isin(terms))
        every = F.sum(F.when(F.col("term").isNull(), F.col("docs"))).cast("double")
        length = F.sum(F.when(F.col("term").isNull(), F.col("length"))).cast("double")
        found = [F.coalesce(F.sum(F.when(F.col("term") == t, F.col("docs"))), F.lit(0)).cast("double") for t in terms]
        return asked.agg(
            F.struct(every.alias("n_docs"), (length / every).alias("avg_len"), F.array(*found).alias("doc_freq"))
        ).scalar()

    def hits(self, spark: SparkSession, day: str, keyword: str) -> DataFrame:
        """Sale details of ``day`` that share a word with ``keyword``, with ``score``; an empty keyword matches all."""
        details = self.details.read(spark).where(F.col("dt") == day)
        if not keyword.strip():
            return details.withColumn("score", F.lit(0.0))
        scored = score_bm25(details, "sku_name", keyword, statistics=lambda terms: self.statistics(spark, terms))
        return scored.where("matched").drop("matched")

    def search(self, spark: SparkSession, day: str, keyword: str, offset: int = 0, size: int = SALE_PAGE_SIZE) -> DataFrame:
        """The whole answer as rows of four sections: total, hit (the page), gender and age_band (all hits)."""
        gender = F.when(F.col("user_gender").isin("M", "F"), F.col("user_gender")).otherwise(F.lit("unknown"))
        band = age_band(F.when(F.col("user_matched"), F.col("user_age")))
        hits = materialize(self.hits(spark, day, keyword).withColumns({"gender": gender, "age_band": band}))
        lines = F.count(F.lit(1)).alias("lines")
        total = hits.agg(lines).select(F.lit("total").alias("section"), F.lit("all").alias("item"), "lines")
        splits = hits.groupingSets([["gender"], ["age_band"]], "gender", "age_band").agg(lines)
        section = F.when(F.col("gender").isNotNull(), F.lit("gender")).otherwise(F.lit("age_band"))
        every = hits.agg(F.count(F.lit(1)).cast("double")).scalar()
        splits = splits.select(
            section.alias("section"), F.coalesce("gender", "age_band").alias("item"), "lines", (F.col("lines") / every).alias("share")
        )
        order = [F.desc("score"), F.asc("order_detail_id")]
        # A page of rows, so one task numbers them at once.
        page = top_page(hits, order, offset, size).withColumn("position", F.row_number().over(Window.orderBy(*order)) + offset)
        shown = [c for c in PAGE_COLUMNS if c in page.columns]
        page = page.select(F.lit("hit").alias("section"), F.col("order_detail_id").alias("item"), *shown)
        answer = page.unionByName(total, allowMissingColumns=True).unionByName(splits, allowMissingColumns=True)
        return answer.select(*PAGE_COLUMNS)


def sale_search_page(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's product search for one day, answered in one call from a new index."""
    index = SaleIndex(new_run_dir(spark, "sale_index"))
    index.add(sale_details(*(read_table(spark, root, t) for t in ("order_info", "order_detail", "user_info"))))
    return index.search(spark, SALE_DAY, SALE_KEYWORD)


# ---------------------------------------------------------------- the same result in SQL

SALE_SEARCH_PAGE_SQL = f"""
SELECT 'total' AS section, 'all' AS item, total AS lines, CAST(NULL AS DOUBLE) AS share, CAST(NULL AS INT) AS position,
  CAST(NULL AS VARCHAR) AS order_id, CAST(NULL AS VARCHAR) AS sku_name, CAST(NULL AS DOUBLE) AS sku_price,
  CAST(NULL AS VARCHAR) AS user_id, CAST(NULL AS VARCHAR) AS user_gender, CAST(NULL AS INT) AS user_age,
  CAST(NULL AS DOUBLE) AS score
FROM ({SALE_SEARCH_TOTAL_SQL})
UNION ALL
SELECT 'hit', order_detail_id, NULL, NULL, row_number() OVER (ORDER BY score DESC, order_detail_id), order_id, sku_name,
  sku_price, user_id, user_gender, user_age, score FROM ({SALE_SEARCH_HITS_SQL})
UNION ALL
SELECT 'gender', gender, lines, share, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ({SALE_SEARCH_GENDER_SPLIT_SQL})
UNION ALL
SELECT 'age_band', band, lines, share, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ({SALE_SEARCH_AGE_BANDS_SQL})"""
