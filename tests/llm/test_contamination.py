"""Benchmark matches against a direct search of every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from shoplens.llm.contamination import match_benchmark, remove_contaminated


def _words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text, items):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        n = min(10, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        places = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
        hit.update(p + k for p in places for k in range(n))
        found |= {str(name)} if places and name is not None else set()
    return len(words), hit, sorted(found)


def _texts(seed):
    rng = random.Random(seed)
    items = [(i, " ".join(rng.choice("ab cd é1 Ff".split()) for _ in range(rng.choice([3, 9, 10, 14])))) for i in range(12)]
    items += [(12, "ab"), (None, "cd " * 11), (13, None), (14, " ?"), (3, "Ff " * 12)]
    docs = [(i, " ".join(rng.choice(["ab", "CD,", "é1", "ff\n", "zz"]) for _ in range(rng.randrange(60)))) for i in range(60)]
    docs += [(100 + i, f"zz zz {text} zz") for i, (_, text) in enumerate(items) if text] + [(200, None), (201, "")]
    return docs, items


@pytest.mark.parametrize("part_chars", [10**9, 90])
def test_matches_equal_brute_force(spark, part_chars):
    docs, items = _texts(4)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = match_benchmark(frame, spark.createDataFrame(items, "item_id long, text string"), part_chars=part_chars)
    got = {r.doc_id: r.matches for r in found.collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        n, hit, names = _brute_force(text, items)
        assert (got[i].n_words, got[i]["items"]) == (n, names)
        assert {w for s in got[i].stretches for w in range(s.start, s.end)} == hit


def test_only_affected_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"x {passage.upper()}!", "a"), (2, passage[4:], "b"), (3, passage[8:], "c"), (4, None, "d")], "doc_id long, text string, items string")
    kept = remove_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert remove_contaminated(docs, nothing).count() == 4
