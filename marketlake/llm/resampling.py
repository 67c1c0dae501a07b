r"""Importance resampling: documents drawn towards the distribution of a target corpus.

Features are runs of one or more consecutive words, hashed into buckets by the CRC-32 of their
UTF-8 bytes. A bucket's gain is the logarithm of how much more often the target has it, and a
document's weight is the mean gain of its features. Adding Gumbel noise and taking the highest
scores draws documents without replacement, with chances in proportion to exp(weight / 1000).

Texts are scanned by an Aho-Corasick automaton over the distinct words of the texts at hand,
each between two spaces. A word's entry carries its CRC and length. That is all it takes to put
together the CRC of any run of words, so no feature is ever built as a string. Tasks send only
counts per bucket, and nothing but the gains, one number a bucket, goes to all tasks.

Words are `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+` after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marketlake.llm.words import LETTERS_AND_DIGITS, pieces, utf8
from marketlake.sources.storage import stage

#: Bytes of text that share an automaton, which takes up to about a hundred times as many.
SCANNED_AT_ONCE = 8 << 20
#: Longer runs of letters, such as encoded data, are read by themselves: an automaton is as deep
#: as its longest entry.
_LONG_WORD = re.compile(rb"([^ ]{257,})")


def _payload(word: bytes) -> int:
    return zlib.crc32(word) | len(word) << 32


def _scan(group: list[tuple[int, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    """For (number of a text, words): the number, with CRC + (length << 32) of each word."""
    import ahocorasick

    parts = [(number, part) for number, piece in group for part in _LONG_WORD.split(piece)]
    automaton = ahocorasick.Automaton()
    for word in set().union(*(part.split() for _, part in parts)):
        if len(word) <= 256:
            automaton.add_word(f" {word.decode('latin-1')} ", _payload(word))
    automaton.make_automaton()
    for number, part in parts:
        if _LONG_WORD.match(part):
            yield number, np.array([_payload(part)], "u8")
        elif len(automaton):
            found = automaton.iter(f" {part.decode('latin-1')} ")
            yield number, np.fromiter((payload for _, payload in found), "u8")


def scan_words(texts: list[bytes | None]) -> list[np.ndarray]:
    """CRC + (length << 32) of every word of each text, in order."""
    parts: list[list[np.ndarray]] = [[] for _ in texts]
    group, size = [], 0
    for number, text in enumerate(texts):
        for piece in pieces(text, LETTERS_AND_DIGITS):
            group.append((number, piece))
            size += len(piece)
            if size >= SCANNED_AT_ONCE:
                for n, found in _scan(group):
                    parts[n].append(found)
                group, size = [], 0
    for n, found in _scan(group):
        parts[n].append(found)
    return [np.concatenate(p) if p else np.empty(0, "u8") for p in parts]


def _step(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (tables[0][crc & 255] ^ tables[1][crc >> 8 & 255]
            ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24])


@lru_cache(maxsize=1)
def _doublings() -> list[np.ndarray]:
    """How a CRC changes when 1, 2, 4, 8... more bytes follow, by each of its own four bytes."""
    table = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], "u4")
    crc = np.arange(256, dtype="u4") << (8 * np.arange(4, dtype="u4"))[:, None]
    steps = [table[crc & 255] ^ crc >> 8]
    while len(steps) < 32:
        steps.append(_step(steps[-1], steps[-1]))
    return steps


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings put together, from that of each and the second one's length."""
    for bit in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> bit & 1, _step(_doublings()[bit], first), first)
    return first ^ second


def feature_buckets(words: np.ndarray, longest_run: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to `longest_run` words of one text."""
    crc, length = (words & 0xFFFFFFFF).astype("u4"), (words >> 32).astype("i8")
    space = np.array([zlib.crc32(b" ")], "u4")
    runs, found = crc, [crc % buckets]
    for n in range(1, min(longest_run, len(words))):
        spaced = joined_crc(runs[:-1], space, np.array([1]))
        runs = joined_crc(spaced, crc[n:], length[n:])
        found.append(runs % buckets)
    return np.concatenate(found)


def text_features(docs: DataFrame, longest_run: int, buckets: int) -> DataFrame:
    """`docs` (text, any others) with n_words and, in place of text, features: the buckets of all
    runs of words as little-endian unsigned 32-bit integers."""
    others = [c for c in docs.columns if c.lower() not in ("text", "n_words", "features")]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = scan_words(utf8(batch.column(len(others))))
            features = [feature_buckets(w, longest_run, buckets).astype("<u4").tobytes() for w in words]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([len(w) for w in words], pa.int64()),
                 pa.array(features, pa.binary())], names=[*others, "n_words", "features"])

    rows = docs.select(*[f"`{c}`" for c in others], F.col("text").cast("string"))
    return rows.mapInArrow(found, StructType(
        [*rows.schema[:-1], StructField("n_words", LongType()), StructField("features", BinaryType())]))


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            found = np.frombuffer(b"".join(batch["features"].to_pylist()), "<u4")
            total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, "i8")
    for row in (featured.select("features").mapInArrow(counted, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier the target has a bucket, rounded down; one
    more feature in each bucket keeps both sides above zero."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], "i8")


def gumbel_noise(doc_id: object, seed: int) -> int:
    """1000 times a Gumbel variate that depends on the seed and the document's id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(featured: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """`featured` (doc_id, n_words, features) as doc_id, n_words, n_features, weight, score."""
    names = ["n_features", "weight", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, features in zip(batch["doc_id"].to_pylist(), batch["features"].to_pylist()):
                found = gains[np.frombuffer(features, "<u4")]
                weight = int(found.sum()) // max(len(found), 1)
                rows.append((len(found), weight, weight + gumbel_noise(doc_id, seed)))
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_words", *names])

    return featured.select("doc_id", "n_words", "features").mapInArrow(scored, StructType(
        [*featured.select("doc_id", "n_words").schema, *(StructField(n, LongType()) for n in names)]))


def ranked(rows: DataFrame, *order: F.Column) -> DataFrame:
    """`rows` with rank: 1, 2, 3... in the given order over all rows.

    Rows are sorted in ranges, one a task. The places within each range are written down, and the
    ranges' sizes then tell where each begins.
    """
    placed = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33).alias("part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return placed.withColumn("part", part).join(before, "part").withColumn(
        "rank", F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1).drop(
        "part", "place", "before")


def resample(docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = 10_000,
             least_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, most like `target` first.

    Takes `docs` (doc_id, text) and `target` (text); other columns are not read. Returns one row
    per row of `docs`: doc_id, n_features, weight, score, rank (null: not drawn). Equal scores go by the smaller doc_id (null
    first). Null and empty texts have no features and the weight 0. Rows with the same doc_id share
    their noise and are ranked one after the other. Empty tables give an empty result, or weights
    that only tell rare from common features if the target is the empty one.
    """
    featured = stage(text_features(docs.select("doc_id", "text"), longest_run, buckets), "features")
    wanted = text_features(target.select("text"), longest_run, buckets)
    gains = bucket_gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets))
    scored = stage(score_documents(featured, gains, seed), "scored")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    return ranked(scored.where(long_enough), F.desc("score"), F.asc("doc_id")).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).select(
        "doc_id", "n_features", "weight", "score", "rank")
