"""Keyword search with facets: the student index and the sale-detail search.

Loading the student index applies writes in write order: a row with a
document id replaces the earlier document with that id, a row without one
adds a document of its own. Searches score every document with BM25 over
the whole index (statistics taken before filters), keep the documents that
pass the exact-match filters and share a token with the query, and return a
page of hits, the total hit count and facet buckets over all hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import matches
from ..functions.profile import age_band
from ..operators.ranking import latest_per_key
from ..operators.relevance import bool_query, facet_counts, score_bm25, top_page
from ..sources.sinks import load_documents
from ..sources.storage import materialize, new_run_dir
from ..sources.tables import read_table
from . import sales

STUDENT_COLUMNS = ["doc_id", "class_id", "stu_id", "name", "sex", "age", "favo", "write_seq"]
INDEX_BUCKETS = 16

# The student search: male students whose hobbies match "ball".
STUDENT_SEX = "男"
STUDENT_QUERY = "球"
PAGE_SIZE = 2
FACET_SIZE = 10

# The sale search: one day's sale details by product keyword ("mobile phone").
SALE_DAY = "2024-03-07"
SALE_KEYWORD = "手机"
SALE_PAGE_SIZE = 20

NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


# ---------------------------------------------------------------- student index


def student_documents(writes: DataFrame) -> DataFrame:
    """Resulting documents after applying ``writes`` in write_seq order.

    A write with doc_id replaces the earlier document with the same doc_id
    (latest write_seq wins); a write without doc_id adds its own document.
    """
    keyed = latest_per_key(writes.where(F.col("doc_id").isNotNull()), ["doc_id"], ["write_seq"])
    added = writes.where(F.col("doc_id").isNull()).dropDuplicates(["write_seq"])
    return keyed.unionByName(added).select(*STUDENT_COLUMNS)


def load_student_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the student index keyed by doc_id (a write without an id adds a document) and return it.

    The load reports the number of items applied and each failed item (a
    write without a write order), written next to the index.
    """
    path = new_run_dir(spark, "student_index")
    report = load_documents(spark, read_table(spark, root, "student"), f"{path}/table", "doc_id", "write_seq")
    report["failed"].write.mode("overwrite").parquet(f"{path}/failed")
    spark.createDataFrame([(report["items"],)], "items long").write.parquet(f"{path}/loaded")
    return report["table"].read(spark).select(*STUDENT_COLUMNS)


def _student_docs(spark: SparkSession, root: str) -> DataFrame:
    return student_documents(read_table(spark, root, "student").where(F.col("write_seq").isNotNull()))


def scored_students(spark: SparkSession, root: str, query: str = STUDENT_QUERY) -> DataFrame:
    return score_bm25(_student_docs(spark, root), "favo", query)


def student_hits(spark: SparkSession, root: str, sex: str = STUDENT_SEX, query: str = STUDENT_QUERY) -> DataFrame:
    """Documents with sex equal to ``sex`` whose hobbies match ``query``, with their scores."""
    return bool_query(_student_docs(spark, root), filters={"sex": sex}, musts={"favo": query})


def student_match_scores(spark: SparkSession, root: str) -> DataFrame:
    return scored_students(spark, root).where("matched").select("write_seq", "score")


def student_search_hits(spark: SparkSession, root: str, offset: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    page = top_page(student_hits(spark, root), [F.desc("score"), F.asc("write_seq")], offset, size)
    return page.select("write_seq", "doc_id", "stu_id", "class_id", "name", "age", "favo", "score")


def student_search_total(spark: SparkSession, root: str) -> DataFrame:
    return student_hits(spark, root).agg(F.count(F.lit(1)).alias("total"))


def student_class_buckets(spark: SparkSession, root: str, size: int = FACET_SIZE) -> DataFrame:
    age = F.when(matches(F.col("age"), NUMBER_TEXT), F.col("age").try_cast("double"))
    return facet_counts(student_hits(spark, root), "class_id", {"max_age": F.max(age)}, size).select(
        "class_id", "doc_count", "max_age"
    )


# ---------------------------------------------------------------- sale search


def sale_hits(details: DataFrame, day: str, keyword: str) -> DataFrame:
    """Sale details of ``day`` matching ``keyword`` with their scores (an empty keyword matches all, score 0).

    BM25 statistics cover the sale details of every day.
    """
    if not keyword.strip():
        return details.where(F.col("dt") == day).withColumn("score", F.lit(0.0))
    scored = score_bm25(details, "sku_name", keyword)
    return scored.where(F.col("matched") & (F.col("dt") == day)).drop("matched")


def _sale_hits(
    spark: SparkSession, root: str, scored: bool = False, day: str = SALE_DAY, keyword: str = SALE_KEYWORD
) -> DataFrame:
    """Hits of ``day``. Only scores depend on the other days, so without ``scored`` just the day is built."""
    orders, lines, users = (read_table(spark, root, t) for t in ("order_info", "order_detail", "user_info"))
    # Built once: the scoring statistics and the hits both read the sale details.
    details = materialize(sales.sale_details(orders, lines, users, None if scored else day))
    return sale_hits(details, day, keyword)


def sale_search_hits(spark: SparkSession, root: str, offset: int = 0, size: int = SALE_PAGE_SIZE) -> DataFrame:
    page = top_page(_sale_hits(spark, root, scored=True), [F.desc("score"), F.asc("order_detail_id")], offset, size)
    return page.select(
        "order_detail_id", "order_id", "sku_name", "sku_price", "user_id", "user_gender", "user_age", "score"
    )


def sale_search_total(spark: SparkSession, root: str) -> DataFrame:
    return _sale_hits(spark, root).agg(F.count(F.lit(1)).alias("total"))


def _split(hits: DataFrame, label) -> DataFrame:
    per = hits.groupBy(label.alias("k")).agg(F.count(F.lit(1)).alias("lines"))
    total = hits.agg(F.count(F.lit(1)).cast("double")).scalar()
    return per.withColumn("share", F.col("lines") / total)


def sale_search_gender_split(spark: SparkSession, root: str) -> DataFrame:
    g = F.col("user_gender")
    label = F.when(g.isin("M", "F"), g).otherwise(F.lit("unknown"))
    return _split(_sale_hits(spark, root), label).select(F.col("k").alias("gender"), "lines", "share")


def sale_search_age_bands(spark: SparkSession, root: str) -> DataFrame:
    age = F.when(F.col("user_matched"), F.col("user_age"))
    return _split(_sale_hits(spark, root), age_band(age)).select(F.col("k").alias("band"), "lines", "share")


# ---------------------------------------------------------------- the same results in SQL

# Tokens in RE2 syntax: one Han character, or a run of non-Han letters or digits.
_PAT = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"

_INDEX = """
keyed AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY write_seq DESC) AS rn
  FROM student WHERE doc_id IS NOT NULL AND write_seq IS NOT NULL) WHERE rn = 1),
added AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY write_seq) AS rn
  FROM student WHERE doc_id IS NULL AND write_seq IS NOT NULL) WHERE rn = 1),
idx AS (SELECT * FROM keyed UNION ALL SELECT * FROM added)"""


def _bm25(docs: str, key: str, text: str, query: str) -> str:
    return f"""
docs AS (SELECT *, coalesce(regexp_extract_all(lower({text}), '{_PAT}'), []) AS toks FROM {docs}),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('{query}'), '{_PAT}')) AS t),
stats AS (SELECT CAST(count(*) AS DOUBLE) AS n_docs, CAST(avg(len(toks)) AS DOUBLE) AS avg_len FROM docs),
df AS (SELECT q.t, CAST(count(*) AS DOUBLE) AS n FROM q, docs WHERE list_contains(docs.toks, q.t) GROUP BY q.t),
terms AS (
  SELECT d.{key} AS k, CAST(len(list_filter(d.toks, lambda x: x = q.t)) AS DOUBLE) AS tf,
         CAST(len(d.toks) AS DOUBLE) AS dl, coalesce(df.n, 0) AS n
  FROM docs d CROSS JOIN q LEFT JOIN df ON df.t = q.t),
scores AS (
  SELECT k, sum(ln(1 + (s.n_docs - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / s.avg_len))) AS score,
         bool_or(tf > 0) AS matched
  FROM terms CROSS JOIN stats s GROUP BY k)"""


LOAD_STUDENT_INDEX_SQL = f"""WITH {_INDEX}
SELECT doc_id, class_id, stu_id, name, sex, age, favo, write_seq FROM idx"""

_STUDENT_HITS = f"""WITH {_INDEX}, {_bm25("idx", "write_seq", "favo", STUDENT_QUERY)},
hits AS (SELECT idx.*, s.score FROM idx JOIN scores s ON s.k = idx.write_seq WHERE s.matched AND idx.sex = '男')"""

STUDENT_MATCH_SCORES_SQL = f"""WITH {_INDEX}, {_bm25("idx", "write_seq", "favo", STUDENT_QUERY)}
SELECT k AS write_seq, score FROM scores WHERE matched"""

STUDENT_SEARCH_HITS_SQL = f"""{_STUDENT_HITS}
SELECT write_seq, doc_id, stu_id, class_id, name, age, favo, score FROM hits
ORDER BY score DESC, write_seq LIMIT 2"""

STUDENT_SEARCH_TOTAL_SQL = f"""{_STUDENT_HITS}
SELECT count(*) AS total FROM hits"""

STUDENT_CLASS_BUCKETS_SQL = f"""{_STUDENT_HITS}
SELECT class_id, count(*) AS doc_count,
       max(CASE WHEN regexp_full_match(age, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(age AS DOUBLE) END) AS max_age
FROM hits WHERE class_id IS NOT NULL GROUP BY class_id ORDER BY doc_count DESC, class_id LIMIT 10"""

_SALE_HITS = f"""WITH sd AS ({sales.SALE_DETAIL_LOAD_SQL}),
{_bm25("sd", "order_detail_id", "sku_name", SALE_KEYWORD)},
hits AS (SELECT sd.*, s.score FROM sd JOIN scores s ON s.k = sd.order_detail_id
         WHERE s.matched AND sd.dt = '{SALE_DAY}')"""

SALE_SEARCH_HITS_SQL = f"""{_SALE_HITS}
SELECT order_detail_id, order_id, sku_name, sku_price, user_id, user_gender, user_age, score FROM hits
ORDER BY score DESC, order_detail_id LIMIT 20"""

SALE_SEARCH_TOTAL_SQL = f"""{_SALE_HITS}
SELECT count(*) AS total FROM hits"""

SALE_SEARCH_GENDER_SPLIT_SQL = f"""{_SALE_HITS}
SELECT CASE WHEN user_gender IN ('M', 'F') THEN user_gender ELSE 'unknown' END AS gender, count(*) AS lines,
       count(*) / (SELECT count(*) FROM hits) AS share
FROM hits GROUP BY 1"""

SALE_SEARCH_AGE_BANDS_SQL = f"""{_SALE_HITS}
SELECT CASE WHEN NOT user_matched OR user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '<20'
            WHEN user_age < 30 THEN '20-29' ELSE '>=30' END AS band,
       count(*) AS lines, count(*) / (SELECT count(*) FROM hits) AS share
FROM hits GROUP BY 1"""
