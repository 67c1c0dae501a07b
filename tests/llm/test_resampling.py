"""Importance resampling against the same scores worked out text by text on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from marketlake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, n_words int"


def features(text, longest):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[at:at + n]) for n in range(1, longest + 1)
                   for at in range(len(found) - n + 1)]


def expected(rows, target, longest, buckets, least, percent):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    of = [features(text, longest) for _, text, *_ in rows]
    s = Counter(bucket(f) for _, found in of for f in found)
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    out = []
    for (doc_id, *_), (found, feats) in zip(rows, of):
        weight = sum(gain[bucket(f)] for f in feats) // len(feats) if feats else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(feats), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(found)])
    able = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): n for n, r in enumerate(able[:len(able) * percent // 100], 1)}
    return [(*r[:4], ranks.get(id(r))) for r in out]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 97)])
def test_equals_scores_text_by_text(spark, monkeypatch, longest, buckets):
    monkeypatch.setattr(resampling, "SCANNED_AT_ONCE", 2000)
    rows = [(n, " ".join(f"Word{n * k % 31}, É{k}" for k in range(n % 40)), None, None) for n in range(200)]
    rows += [(500, None, None, None), (501, "", "x", 1), (502, "--- !!", None, None), (503, "a" * 3000 + " b c", None, None),
             (504, "very long text " * 40_000, None, None)]
    target = ["word1 word2 É1 É3", None, "very good"]
    got = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(4),
                              spark.createDataFrame([(t,) for t in target], "text string"),
                              longest, buckets, least_words=5, percent=30)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, target, longest, buckets, 5, 30))


def test_nulls_repeated_rows_and_nothing(spark):
    long = "one two three"
    rows = spark.createDataFrame([(None, long, None, None), (1, long, None, None), (1, long, None, None)], SCHEMA)
    none = spark.createDataFrame([], "text string")
    got = resampling.resample(rows, none, least_words=1, percent=100).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3]
    assert resampling.resample(rows.limit(0), none).count() == 0
