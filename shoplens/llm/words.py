"""Words of whole texts as 64-bit numbers, computed for many texts at once with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z. On UTF-8 bytes that is a table lookup, so word limits and word hashes
come from a few array operations per slice of texts instead of a regular
expression per text. Two different words share a number with a chance of
about 2**-60, which is taken as never.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

_LETTERS = np.array([chr(i).lower().encode("latin-1")[0] if i < 128 else i for i in range(256)])
_IN_WORD = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)[_LETTERS]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of texts ``first`` to ``first + len(bounds) - 2`` of a batch; text i has ids[bounds[i]:bounds[i + 1]]."""

    first: int
    ids: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, step, np.uint64))])
            for step in (_STEP, _STEP_INVERSE)
        )
    return _powers[0][:n], _powers[1][:n]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes: (first text, bytes, text offsets)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, raw_offsets, raw_data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw_data, np.uint8) if raw_data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_limits(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after its last; a word never spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    last = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return first, last


class ByteSums(NamedTuple):
    """Running sums that give the hash of any byte range at once."""

    total: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> ByteSums:
        powers, inverse = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * powers[:-1], out=total[1:])
        return cls(total, inverse)

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.total[last] - self.total[first]) * self.inverse[first])


def words_of(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """Word numbers of every text, a slice of texts at a time; null and empty texts have no words."""
    for start, data, offsets in slices(texts, limit):
        first, last = word_limits(data, offsets)
        yield Words(start, ByteSums.of(data).hashes(first, last), np.searchsorted(first, offsets))


def runs(ids: np.ndarray, n: int) -> np.ndarray:
    """One number for each run of ``n`` consecutive words, by the place of its first word."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(_STEP) + ids[k : k + len(out)]
    return mix(out)


def shingles(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each text's word runs of length ``n``, and the text each belongs to.

    A text of fewer words, but at least one, has all its words as its one run.
    """
    counts = np.diff(words.bounds)
    found = runs(words.ids, n)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = (owner[: len(found)] == owner[n - 1 :]) if len(found) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < n))
    single = [runs(words.ids[words.bounds[i] : words.bounds[i + 1]], counts[i])[0] for i in short]
    values = np.concatenate([found[whole], np.array(single, np.uint64)])
    owners = np.concatenate([owner[: len(found)][whole], short])
    order = np.argsort(owners, kind="stable") if len(short) else slice(None)
    return values[order], owners[order]
