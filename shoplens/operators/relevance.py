"""Keyword relevance: token match and BM25 scores over a table of documents.

Corpus statistics (document count, mean length, and the document frequency
of each query token) are computed once over the whole table as scalar
subqueries, so every row is scored in the same pass with built-in array
expressions; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens

K1 = 1.2
B = 0.75


def _statistics(with_tokens: DataFrame, terms: list[str]) -> Column:
    return with_tokens.agg(
        F.struct(
            F.count(F.lit(1)).cast("double").alias("n_docs"),
            F.avg(F.size("__tokens")).cast("double").alias("avg_len"),
            F.array(
                *[F.count(F.when(F.array_contains("__tokens", F.lit(t)), 1)).cast("double") for t in terms]
            ).alias("doc_freq"),
        )
    ).scalar()


def score_bm25(
    docs: DataFrame,
    text_col: str,
    query: str,
    k1: float = K1,
    b: float = B,
    extra_terms: tuple[str, ...] = (),
    statistics: Callable[[list[str]], Column] | None = None,
) -> DataFrame:
    """Add ``matched`` (shares a token with the query) and ``score`` (BM25) to every document.

    Statistics are taken over all of ``docs``, before any filter the caller
    applies afterwards: the document count, the mean length and the document
    frequency of each query token come from one aggregation pass (a scalar
    subquery), and a second pass scores the rows. ``statistics`` gives them
    instead, for the query's tokens, where they are already known.
    """
    spark = docs.sparkSession
    # The query's tokens, by the same tokenizer as the documents (a one-row job).
    terms = spark.range(1).select(F.array_distinct(tokens(F.lit(query), extra_terms))).first()[0]
    with_tokens = docs.withColumn("__tokens", tokens(F.col(text_col), extra_terms))
    stats = statistics(terms) if statistics else _statistics(with_tokens, terms)
    length = F.size("__tokens").cast("double")
    # Subqueries cannot sit inside a lambda: bind the statistics to a column first.
    bound = with_tokens.withColumn("__stats", stats)

    def term(i: int, t: str) -> Column:
        n = F.col("__stats.doc_freq")[i]
        tf = F.size(F.filter(F.col("__tokens"), lambda x: x == F.lit(t))).cast("double")
        idf = F.log(F.lit(1.0) + (F.col("__stats.n_docs") - n + F.lit(0.5)) / (n + F.lit(0.5)))
        return idf * tf * F.lit(k1 + 1.0) / (
            tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * length / F.col("__stats.avg_len"))
        )

    score = F.lit(0.0)
    for i, t in enumerate(terms):
        score = score + term(i, t)
    query_terms = F.array(*[F.lit(t) for t in terms]).cast("array<string>")
    matched = F.arrays_overlap(F.col("__tokens"), query_terms) if terms else F.lit(False)
    return bound.withColumns({"matched": matched, "score": score}).drop("__tokens", "__stats")


def bool_query(docs: DataFrame, filters: Mapping[str, str], musts: Mapping[str, str]) -> DataFrame:
    """Documents passing every exact ``filters`` (field equals value, unscored) and matching every
    ``musts`` (field shares a token with the text), with ``score`` the sum of the musts' BM25 scores.

    Scores use statistics over all of ``docs``, before the filters.
    """
    scored = docs
    names = []
    for i, (field, text) in enumerate(musts.items()):
        scored = score_bm25(scored, field, text).withColumnsRenamed({"matched": f"__m{i}", "score": f"__s{i}"})
        names.append(i)
    keep = F.lit(True)
    for field, value in filters.items():
        keep = keep & (F.col(field) == F.lit(value))
    total = F.lit(0.0)
    for i in names:
        keep = keep & F.col(f"__m{i}")
        total = total + F.col(f"__s{i}")
    helper = [f"__m{i}" for i in names] + [f"__s{i}" for i in names]
    return scored.where(keep).withColumn("score", total).drop(*helper)


def top_page(df: DataFrame, order: list[Column], offset: int, size: int) -> DataFrame:
    """Rows offset+1 .. offset+size in ``order`` (a top-k: Spark keeps only k rows per task)."""
    return df.orderBy(*order).offset(offset).limit(size) if offset else df.orderBy(*order).limit(size)


def facet_counts(df: DataFrame, field: str, metrics: dict[str, Column], size: int) -> DataFrame:
    """Per non-null value of ``field``: doc_count plus metrics; the ``size`` largest buckets, ties by key."""
    buckets = df.where(F.col(field).isNotNull()).groupBy(field).agg(
        F.count(F.lit(1)).alias("doc_count"), *[m.alias(name) for name, m in metrics.items()]
    )
    return buckets.orderBy(F.desc("doc_count"), F.asc(field)).limit(size)
