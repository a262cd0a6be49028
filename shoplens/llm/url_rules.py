"""Judge URLs by a list of sites and paths to block or allow.

A rule names a host and the beginning of a path, and covers the host's
subdomains. Its canonical form is host + path. A URL can only meet rules
among its own canonical forms: its host and parent domains, each with the
beginnings of its path, in the lengths that the list has. A blocked Bloom
filter over the list answers for each form with one look at one small block
whether the list may hold it. The few forms that pass go to an exact join
with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

#: (host, path, verdict)
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
BLOCK_WORDS = 4
BITS_PER_RULE = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and the bit it sets in each word of the block."""
    hashes = hashes.view(np.uint64)
    bits = (hashes[:, None] >> (np.arange(BLOCK_WORDS, dtype=np.uint64) * np.uint64(6))) & np.uint64(63)
    return ((hashes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), np.uint64(1) << bits


def bloom_filter(rules: DataFrame, blocks: int) -> np.ndarray:
    """Blocked Bloom filter of the column ``canonical``: ``blocks`` rows of four 64-bit words.

    Each task folds its rules into words; words of one block are combined
    before they travel. The driver gets the filter alone, whose size is fixed
    by ``blocks``.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bits = _places(batch["hash"].to_numpy(), blocks)
            columns = [pa.array(at), *(pa.array(bits[:, i].view(np.int64)) for i in range(BLOCK_WORDS))]
            yield pa.RecordBatch.from_arrays(columns, ["block", *(f"w{i}" for i in range(BLOCK_WORDS))])

    words = [f"w{i}" for i in range(BLOCK_WORDS)]
    hashed = rules.select(F.xxhash64("canonical").alias("hash"))
    folded = hashed.mapInArrow(fold, ", ".join(["block bigint", *(f"{w} bigint" for w in words)]))
    table = folded.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]).toArrow()
    out = np.zeros((blocks, BLOCK_WORDS), np.uint64)
    for i, w in enumerate(words):
        out[table["block"].to_numpy(), i] = table[w].to_numpy().view(np.uint64)
    return out


def _maybe_listed(spark: SparkSession, bloom: np.ndarray):
    shared = spark.sparkContext.broadcast(bloom)

    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for forms in batches:
            hashes = forms.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
            at, bits = _places(hashes, len(shared.value))
            yes = ((shared.value[at] & bits) == bits).all(axis=1)
            offsets = np.concatenate([[0], np.cumsum(forms.value_lengths().fill_null(0).to_numpy())])
            yield pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(yes))

    return F.arrow_udf(test, "array<boolean>")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows with a null are
    ignored. The rule with the longest canonical form that fits wins; between
    equal forms, the greatest verdict by name. URLs that no rule fits, null
    ones too, have a null ``rule`` and the ``default`` verdict. Columns of
    ``pages`` with these four names are replaced; the rest stay.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("canonical"), F.length("host").alias("h"), F.length("path").alias("p"), "verdict"
    )
    lengths = [(r.h, r.p) for r in listed.select("h", "p").distinct().collect()]
    n = listed.count()
    judged = pages.withColumns({"path": url_path(pages[url]), "host": url_host(pages[url])})
    if not n:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    bloom = bloom_filter(listed, max(1, n * BITS_PER_RULE // (64 * BLOCK_WORDS)))
    sizes = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(p).alias("p")) for h, p in lengths])
    host_length, path_length = F.length("host"), F.length("path")
    fits = F.filter(
        sizes,
        lambda s: (path_length >= s["p"])
        & ((host_length == s["h"]) | (F.substring("host", host_length - s["h"], F.lit(1)) == ".") & (host_length > s["h"])),
    )
    forms = F.transform(
        fits, lambda s: F.concat(F.substring("host", host_length - s["h"] + 1, s["h"]), F.substring("path", F.lit(1), s["p"]))
    )
    urls = judged.select("host", "path").distinct().withColumn("forms", forms)
    maybe = _maybe_listed(pages.sparkSession, bloom)(F.transform("forms", lambda f: F.xxhash64(f)))
    urls = urls.withColumn("maybe", maybe)
    possible = urls.select("host", "path", F.explode(F.filter("forms", lambda f, i: F.get("maybe", i))).alias("canonical"))
    best = F.max(F.struct(F.length("canonical").alias("n"), "canonical", "verdict")).alias("best")
    exact = possible.join(listed.select("canonical", "verdict"), "canonical").groupBy("host", "path").agg(best)
    kept = [c for c in judged.columns if c not in ("rule", "verdict")]
    return judged.select(*kept).join(exact, ["host", "path"], "left").select(
        *kept, F.col("best.canonical").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Block or allow each of ``pages`` by the listed sites."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
