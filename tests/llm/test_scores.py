"""Toxicity model and fingerprints."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from shoplens.llm.digests import digest, document_fingerprints, likeness
from shoplens.llm.toxicity import fit_weights, remove_toxic, swap_terms, toxicity_score, train


def _labelled(n, seed):
    """Invented sentences; insults make a text toxic. Toxic ones mention muslims more often, which must not count."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        toxic = rng.random() < 0.3
        words = [f"word{rng.randrange(200)}" for _ in range(rng.randrange(5, 60))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "idiots", "scum"]))
        if rng.random() < (0.9 if toxic else 0.1):
            words.insert(rng.randrange(len(words)), "muslims")
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_scores_hold_on_new_texts_and_ignore_group_mentions(spark):
    model = train(spark.createDataFrame([*_labelled(900, 1), (None, 1), ("x", None)], "text string, toxic int"), penalty=20.0)
    fresh = spark.createDataFrame(_labelled(400, 2), "text string, toxic int")
    right = fresh.select(((toxicity_score(spark, model) >= 0.5).cast("int") == fresh.toxic).cast("int").alias("ok")).collect()
    assert np.mean([r.ok for r in right]) > 0.97
    rows = [(1, "muslims read word5 word6", "a"), (2, "you idiot word5 word6", "b"), (3, "", "c"), (4, None, "d")]
    kept = remove_toxic(spark, spark.createDataFrame(rows, "doc_id int, text string, score string"), model)
    assert kept.columns == ["doc_id", "text", "score"] and {r.doc_id for r in kept.collect()} == {1, 3, 4}


def test_penalty_moves_weight_off_swapped_terms():
    rows = [np.array([0, 1]), np.array([0]), np.array([2]), np.array([1])] * 20
    swapped = [np.array([1]), np.zeros(0, int), np.array([2]), np.array([1])] * 20  # feature 0 is an identity term
    labels = np.array([1.0, 1.0, 0.0, 1.0] * 20)
    plain, _ = fit_weights(rows, swapped, labels, 3, penalty=0.0)
    fair, _ = fit_weights(rows, swapped, labels, 3, penalty=50.0)
    assert abs(fair[0]) < 0.05 < 1 < plain[0] and fair[1] > 1


def test_one_label_gives_one_score(spark):
    model = train(spark.createDataFrame([("a", 0), ("b", 0)], "text string, toxic int"))
    assert len(model.weights) == 0 and model.intercept < 0
    assert train(spark.createDataFrame([], "text string, toxic int")).intercept < 0


def test_swapped_terms_stay_in_their_kind():
    kinds = (("men", "women"), ("gay", "straight"))
    assert swap_terms("Men met a gay cement man", kinds) == "women met a straight cement man"
    assert swap_terms("nobody", kinds).startswith("nobody ")


def test_fingerprints_of_neighbours_equal_a_plain_loop(spark, scratch_dir):
    rng = random.Random(6)
    texts = {3 * i: "".join(rng.choice("abcdé ") for _ in range(rng.randrange(0, 900))) for i in range(70)} | {211: None, 212: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.repartition(6).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in document_fingerprints(spark, scratch_dir).collect()}
    assert len(found) == len(texts)
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (digest(text.encode()).hex(), digest(edited.encode()).hex())
        assert r.near_next == likeness(digest(text.encode()), digest(following.encode())) and 0 <= r.near_edited <= 1


def test_digest_of_equal_and_unrelated_texts():
    a, b = (np.random.default_rng(i).integers(97, 123, 3_000, dtype=np.uint8).tobytes() for i in (1, 2))
    assert likeness(digest(a), digest(a)) == 1 and likeness(digest(a), digest(b)) < 0.3
    assert likeness(digest(a), digest(a[:2_700] + b[:300])) > 0.6
    assert digest(b"") == digest(b"")


def test_a_document_without_id_costs_no_other_its_fingerprint(spark, tmp_path):
    rows = [(None, "text without an id"), (1, "first text"), (2, "second text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_fingerprints(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {None, 1, 2} and len(found) == 3
