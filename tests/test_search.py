"""Student index, student search and sale search against SQL statements of the same results, plus a hand-made case."""

import math
import os

import pytest

from shoplens.operators.relevance import score_bm25
from shoplens.plans import search

from .conftest import data_dir, scale_dir
from .sqlcheck import assert_same_rows

CASES = [
    ("load_student_index", search.load_student_index, search.LOAD_STUDENT_INDEX_SQL),
    ("student_match_scores", search.student_match_scores, search.STUDENT_MATCH_SCORES_SQL),
    ("student_search_hits", search.student_search_hits, search.STUDENT_SEARCH_HITS_SQL),
    ("student_search_total", search.student_search_total, search.STUDENT_SEARCH_TOTAL_SQL),
    ("student_class_buckets", search.student_class_buckets, search.STUDENT_CLASS_BUCKETS_SQL),
    ("sale_search_hits", search.sale_search_hits, search.SALE_SEARCH_HITS_SQL),
    ("sale_search_total", search.sale_search_total, search.SALE_SEARCH_TOTAL_SQL),
    ("sale_search_gender_split", search.sale_search_gender_split, search.SALE_SEARCH_GENDER_SPLIT_SQL),
    ("sale_search_age_bands", search.sale_search_age_bands, search.SALE_SEARCH_AGE_BANDS_SQL),
]


def _folder(sf):
    return scale_dir(sf) if sf != "odd" else os.path.join(data_dir(), "odd")


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, job, sql):
    folder = _folder(sf)
    assert_same_rows(job(spark, folder), sql, folder)


def _bm25(docs, query, k1=1.2, b=0.75):
    n_docs = len(docs)
    avg = sum(len(d) for d in docs) / n_docs
    out = []
    for d in docs:
        s = 0.0
        for t in dict.fromkeys(query):
            n = sum(1 for x in docs if t in x)
            tf = d.count(t)
            s += math.log(1 + (n_docs - n + 0.5) / (n + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(d) / avg))
        out.append(s)
    return out


def test_scores_on_hand_made_hobbies(spark):
    # Made-up hobby texts: Han characters are single tokens, Latin runs are whole tokens.
    rows = [(1, "篮球"), (2, "足球 篮球"), (3, "乒乓球"), (4, "排球"), (5, "游泳"), (6, None), (7, "Ball-ball BALL")]
    df = spark.createDataFrame(rows, "k long, favo string")
    got = {r["k"]: (r["matched"], r["score"]) for r in score_bm25(df, "favo", "球 ball").collect()}
    toks = [["篮", "球"], ["足", "球", "篮", "球"], ["乒", "乓", "球"], ["排", "球"], ["游", "泳"], [], ["ball", "ball", "ball"]]
    expected = _bm25(toks, ["球", "ball"])
    for (k, _), want, t in zip(rows, expected, toks):
        assert got[k][0] == bool(set(t) & {"球", "ball"})
        assert math.isclose(got[k][1], want, rel_tol=1e-12, abs_tol=1e-12)
