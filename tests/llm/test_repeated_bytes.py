"""Repeated bytes against looking up every string of the texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import repeated_bytes
from shoplens.llm.repeated_bytes import Reach, find_repeats, without_ranges


def _plain(texts, length):
    """Covered byte ranges of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        spans = []
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                if spans and spans[-1][1] >= i:
                    spans[-1][1] = i + length
                else:
                    spans.append([i, i + length])
        out.append([tuple(s) for s in spans])
    return out


def _texts(rng):
    """Made-up texts that share passages, whole texts, single changes, runs of one letter and zero bytes."""
    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))

    def prose(n):
        return " ".join(word() for _ in range(n))

    shared = [prose(rng.randint(3, 40)) for _ in range(8)]
    texts = [" ".join(rng.choice([prose(rng.randint(1, 12)), rng.choice(shared)]) for _ in range(rng.randint(1, 8))) for _ in range(120)]
    for text in texts[:25]:
        at = rng.randrange(len(text) + 1)
        texts += [text, text[:at] + "#" + text[at + 1 :], text[: at + 3]]
    return [*texts, "", None, "a" * 300, "a" * 31, "ab" * 60, "\0" * 50, shared[0] + "\0" * 40, "\0" * 7, "x"]


@pytest.mark.parametrize("crowd", [2_000, 3])
def test_ranges_equal_a_lookup_of_every_string(spark, crowd):
    texts = _texts(random.Random(crowd))
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id int, text string, row int").repartition(5)
    found = find_repeats(rows, length=40, head=16, crowd=crowd)
    got = {r.id: [tuple(x) for x in r.repeats] for r in found.collect()}
    assert found.columns == ["id", "text", "row", "repeats"]
    assert got == dict(enumerate(_plain(texts, 40)))


def test_long_texts_are_sampled_alike_in_pieces(monkeypatch):
    rng = random.Random(9)
    text = "".join(rng.choice("ab ") for _ in range(5_000)) + "c" * 500
    whole = [np.concatenate(x) for x in zip(*repeated_bytes._sample(pa.array([text]), Reach(60, 20)))]
    monkeypatch.setattr(repeated_bytes, "PIECE_BYTES", 700)
    pieces = [np.concatenate(x) for x in zip(*repeated_bytes._sample(pa.array([text]), Reach(60, 20)))]
    assert all((a == b).all() for a, b in zip(whole, pieces))


def test_rest_is_what_no_range_covers(spark):
    rows = [("héllo", [(1, 3), (4, 5)]), ("abc", []), (None, [])]
    table = spark.createDataFrame(rows, "text string, repeats array<struct<start:long,end:long>>")
    assert [bytes(r[0]) for r in table.select(without_ranges("text", "repeats")).collect()] == [b"hlo", b"abc", b""]


def test_no_rows(spark):
    assert find_repeats(spark.createDataFrame([], "text string")).collect() == []
