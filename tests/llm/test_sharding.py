"""Shards of made-up documents: even sizes, gapless slots, and copies kept together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.llm import sharding, spread

SCHEMA = "doc_id long, text string, shard string, size int"


def check(rows, got, shards):
    """Every row is there once, slots have no gaps; returns bytes per shard and shards per text."""
    text = defaultdict(list)
    for doc_id, t, *_ in rows:
        text[doc_id].append((t or "").encode())
    assert sorted(map(str, (r.doc_id for r in got))) == sorted(str(r[0]) for r in rows)
    slots, sizes, of_text = defaultdict(list), Counter({s: 0 for s in range(shards)}), defaultdict(Counter)
    for r in got:
        own = [t for t in text[r.doc_id] if zlib.crc32(t) == r.text_crc32 and len(t) + 1 == r.size]
        assert own
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        of_text[own[0]][r.shard] += 1
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes, of_text


def test_copies_meet_in_shards_of_equal_size(spark):
    rows = [(n, f"alone {n} " * (1 + n % 20), None, None) for n in range(2000)]
    rows += [(5000 + n, f"copied {n % 100} " * 8, None, None) for n in range(600)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), shards=8).collect()
    sizes, of_text = check(rows, got, 8)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8
    assert all(len(shards) == 1 for shards in of_text.values())


def test_a_text_larger_than_a_shard_fills_whole_shards(spark):
    rows = [(n, "the same text " * 10, None, None) for n in range(900)]
    rows += [(n, f"pair {n // 2} " * 12, None, None) for n in range(1000, 3000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=10).collect()
    sizes, of_text = check(rows, got, 10)
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 10
    together = [len(s) == 1 for t, s in of_text.items() if t.startswith(b"pair")]
    assert sum(together) > 0.9 * len(together)  # by chance it would be a tenth


@pytest.mark.parametrize("rows", [
    [], [(1, None, None, None)], [(1, "", "x", 1), (1, "", "x", 1), (None, None, None, None), (None, "a", None, None)],
    [(1, "long " * 100_000, None, None), (2, "b", None, None), (3, "b", None, None)]])
def test_odd_rows(spark, rows):
    check(rows, sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), shards=4).collect(), 4)


def test_quotas_let_shards_swap_and_fill_rooms():
    allowed = {(a, b): share for a, b, share in sharding.quotas({(0, 1): 100, (1, 0): 40, (2, 1): 60}, [50, 90, 10], 102)}
    assert allowed == {(0, 1): pytest.approx(0.46), (1, 0): 1.0, (2, 1): pytest.approx(0.1)}


def test_running_totals_and_group_joins(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    got = {r.id: r.before for r in spread.running_totals(rows, [F.col("id").desc()], "id").collect()}
    assert got == {n: sum(range(n + 1, 1000)) for n in range(1000)}
    groups = rows.groupBy("k").agg(F.count("*").alias("n")).where("k % 2 = 0")
    joined = spread.join_groups(rows, groups, "k", "n", 1000)
    assert {(r.id, r.n) for r in joined.collect()} == {(n, 334 if n % 3 == 0 else 1) for n in range(1000)
                                                        if n % 3 == 0 or n % 2 == 0}
