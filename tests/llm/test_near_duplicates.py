"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from shoplens.llm.near_duplicates import dart_signatures, keep_one_of_each, near_duplicate_classes
from shoplens.llm.repeated_paragraphs import repeated_paragraphs, without_repeats
from shoplens.llm.repeated_passages import repeated_passages
from shoplens.llm.similar_texts import similar_classes


def _runs(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def _brute_force(texts):
    """Smallest id of each text's class, joining pairs at Jaccard 0.8 or more."""
    sets, root = {i: _runs(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def _families(seed=1):
    """Texts of invented words: families with edits that leave them close to 0.8 alike, and loners."""
    rng, texts = random.Random(seed), {}
    for _ in range(6):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(8):
            words = base[:]
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            texts[len(texts)] = " ".join(words)
    return texts | {100: "Short text", 101: "short TEXT!", 102: "other words here"}


def test_classes_equal_brute_force(spark):
    texts = _families()
    rows = [*texts.items(), (200, None), (201, ""), (202, "?!"), (203, "?!")]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in found} == _brute_force(texts)


def test_large_buckets_are_compared_in_pieces(spark):
    texts = _families(2)
    docs = spark.createDataFrame([(i, t, [7]) for i, t in texts.items()], "key long, text string, bands array<long>")
    found = similar_classes(docs.select("key", "bands"), lambda keys: docs.join(keys, "key").select("key", "text"), piece=5)
    roots = {r.node: r.root for r in found.collect()}
    assert {i: roots.get(i, i) for i in texts} == _brute_force(texts)


def test_one_of_each_class_stays_with_all_columns(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(3, long, "c"), (1, long + " more", "a"), (1, long + " more", "a"), (None, long, "n"), (5, "", "e"), (5, "", "e"), (6, None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted((r.doc_id, r.key) for r in kept.collect() if r.key) == [(1, "a"), (5, "e"), (5, "e")]
    assert kept.count() == 4
    assert keep_one_of_each(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unlike_texts_with_one_id_both_stay(spark):
    rows = [(1, "one text about ships and the sea"), (1, "another story told of distant mountains")]
    assert sorted(tuple(r) for r in keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == sorted(rows)


def test_signatures_estimate_weighted_jaccard():
    elements = np.arange(1, 41, dtype=np.uint64) * np.uint64(0x1234567)
    a, b = np.linspace(0.5, 3, 40), np.linspace(3, 0.2, 40)
    k = 4_000
    one, two = dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 40), 2, k)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert np.isfinite(one).all() and abs((one == two).mean() - expected) < 4 * (expected / k) ** 0.5


def test_repeated_paragraphs_are_found_and_cut(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    near = passage.replace("p30", "changed")
    rows = [(1, f"intro one\n{passage}", 0), (2, f"{near}\nend", 1), (3, f"{passage}\n{passage}", 2), (4, "intro one", 3), (5, None, 4), (6, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    found = {(r.id, r.place): (r.first_id, r.first_place, r.cluster_size, r.removed) for r in repeated_paragraphs(docs).collect()}
    assert found == {(1, 1): (1, 1, 4, False), (2, 0): (1, 1, 4, True), (3, 0): (1, 1, 4, True), (3, 1): (1, 1, 4, True)}
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert cut == {1: rows[0][1], 2: "end", 3: "", 4: "intro one", 5: None, 6: ""}


def test_passages_within_and_across_lines_are_found_and_cut(spark):
    words = [f"p{i}" for i in range(50)]
    passage, lines = " ".join(words), "\n".join(" ".join(words[i : i + 10]) for i in range(0, 50, 10))
    other = [" ".join(f"{c}{i}" for i in range(80)) for c in "abcd"]
    rows = [(1, f"{other[0]} {passage} {other[1]}"), (2, f"{other[2]}\n{lines}\nend"), (3, f"{other[3]} {passage}. Last"), (4, " ".join(words[:49]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.id, r.place, r.start, r.n_words, r.first_id, r.cluster_size, r.removed) for r in repeated_paragraphs(docs).collect()}
    assert found == {(1, 0, 80, 50, 1, 3, False), (2, 1, 80, 50, 1, 3, True), (3, 0, 80, 50, 1, 3, True)}
    cut = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert cut == {1: rows[0][1], 2: f"{other[2]}\nend", 3: f"{other[3]} Last", 4: rows[3][1]}


def test_passages_equal_a_count_of_all_windows(spark):
    rng, n = random.Random(3), 12
    base = [[f"w{rng.randrange(50)}" for _ in range(40)] for _ in range(4)]
    texts = {i: [w if rng.random() > 0.02 else "edit" for part in rng.sample(base, 2) for w in part] for i in range(12)}
    seen = {}
    for i, words in texts.items():
        for at in range(len(words) - n + 1):
            seen.setdefault(tuple(words[at : at + n]), []).append((i, at))
    covered = {(i, at + k, (i, at) != places[0]) for places in seen.values() if len(places) > 1 for i, at in places for k in range(n)}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "id long, text string")
    passages = repeated_passages(docs, n)
    assert {(r.id, r.start + k, r.removed) for r in passages.collect() for k in range(r.n_words)} == covered
    # Windows travel by the run they name; a shuffle of every single window would outgrow the texts.
    plan = passages._jdf.queryExecution().toString()
    assert "hashpartitioning(run#" in plan and "hashpartitioning(window#" not in plan
