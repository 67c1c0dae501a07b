"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and hashed to the axis it then
lies closest to. Two such hashes make a bucket, and each vector also goes to the buckets of its
second-closest axes. Vectors that share a bucket are compared in double precision, so no link
is below the threshold, and at a cosine of 0.98 about one pair in 100,000 never shares a bucket.

Equal vectors are compared once, as one. A bucket is compared in square blocks of bounded size,
each a task's work of its own, and a block only gives out counts and one link per vector. So
neither a hot bucket nor a large group of near copies is held, or written as pairs, anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.links import components
from marketlake.sources.storage import stage

#: Independent tables of buckets, and hashes that make up a bucket's name.
TABLES, HASHES = 4, 2
#: Rows on each side of a block.
BLOCK_ROWS = 1024


def _turned(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; rows have 2^n columns."""
    for flip in signs:
        x, half = x * flip, 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:],
                                pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), -1)
            half *= 2
    return x


def bucket_codes(x: np.ndarray, seed: int = 7) -> np.ndarray:
    """The buckets of each row, TABLES * 2 ** HASHES of them, as distinct integers."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    random = np.random.default_rng([seed, width])
    codes = []
    for table in range(TABLES):
        names = np.full((len(x), 1), table, "i8")
        for _ in range(HASHES):
            y = _turned(x, random.choice([-1.0, 1.0], size=(3, width)))
            near = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :2]
            axes = 2 * near + (np.take_along_axis(y, near, 1) > 0)
            names = (names[:, :, None] * (2 * width) + axes[:, None, :]).reshape(len(x), -1)
        codes.append(names)
    return np.concatenate(codes, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector"].to_pylist()
        codes: list = [None] * len(vectors)
        for size in {len(v) for v in vectors}:
            rows = [n for n, v in enumerate(vectors) if len(v) == size]
            for n, own in zip(rows, bucket_codes(np.array([vectors[n] for n in rows], "f8"))):
                codes[n] = own
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(codes, pa.list_(pa.int64()))], names=[*batch.schema.names, "codes"])


def _linked(rows: dict[str, np.ndarray], code: int, across: bool, least: float
            ) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a block, the links first found here, and the smallest id it leads to."""
    x = np.stack(rows["vector"]).astype("f8")
    # Scaling by the largest part first keeps squares of any finite vector in range.
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    if across:
        near &= rows["chunk"][:, None] != rows["chunk"][None, :]
    codes, size = np.stack(rows["codes"]), rows["size"]
    links = np.zeros(len(x), "i8")
    a, b = np.nonzero(near)
    for at in range(0, len(a), 20_000):  # a pair counts in the first bucket it shares only
        i, j = a[at:at + 20_000], b[at:at + 20_000]
        shared = (codes[i][:, :, None] == codes[j][:, None, :]).any(axis=2)
        first = np.where(shared, codes[i], np.iinfo("i8").max).min(axis=1) == code
        links += np.bincount(i[first], size[j[first]], len(x)).astype("i8")
    lead = rows["id"].copy()
    while True:  # the smallest id passes along the links until all have it
        reached = lead.copy()
        np.minimum.at(reached, a, lead[b])
        if (reached == lead).all():
            return links, lead
        lead = reached


def _compared(least: float):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks come one after the other; each is compared as soon as it is complete."""
        def done() -> pa.RecordBatch | None:
            if len(waiting) < 2:
                return None
            names = ("id", "size", "vector", "codes", "chunk")
            columns = list(zip(*waiting))
            rows = {name: np.array(column) for name, column in zip(names, columns)}
            links, lead = _linked(rows, key[1], key[2] != key[3], least)
            found = lead != rows["id"]
            found |= links > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(c[found]) for c in (rows["id"], links, lead)], names=["id", "links", "lead"]
            ) if found.any() else None

        key: tuple = ()
        waiting: list[tuple] = []
        for batch in batches:
            columns = {name: batch[name].to_pylist() for name in batch.schema.names}
            for *own, id_, size, vector, codes, chunk in zip(*(columns[c] for c in (
                    "label", "code", "low", "high", "dims", "id", "size", "vector", "codes", "chunk"))):
                if tuple(own) != key:
                    if out := done():
                        yield out
                    key, waiting = tuple(own), []
                waiting.append((id_, size, vector, codes, chunk))
        if out := done():
            yield out

    return compared


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98, block_rows: int = BLOCK_ROWS
                 ) -> DataFrame:
    """For `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors link when their labels and lengths are equal and their cosine is at least
    `least_cosine`. A row links with nothing, and is kept, if its vec_id, label or embedding is
    null, or its embedding is empty, zero, or holds null, NaN or infinity. Rows with the same
    vec_id are links of each other if their vectors are, and are kept or dropped together.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))
                                    & ~F.isnan(v)) & F.exists(vector, lambda v: v != 0), F.lit(False)))
    rows = vectors.select("vec_id", "label", F.when(usable, vector).alias("vector"))
    alike = stage(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("size")), "vector-classes")
    columns = alike.select("id", "size", "label", "vector")
    hashed = stage(columns.mapInArrow(
        _hashed, "id long, size long, label int, vector array<double>, codes array<long>"
        .replace("label int", f"label {alike.schema['label'].dataType.simpleString()}")), "vector-codes")

    buckets = hashed.select("*", F.size("vector").alias("dims"), F.explode("codes").alias("code"))
    key = ["label", "dims", "code"]
    counts = buckets.groupBy(*key).count().where("count > 1")
    chunks = F.ceil(F.col("count") / block_rows).cast("int")
    blocks = (buckets.join(counts, key).withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
              .select("*", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))
    block = [*key, "low", "high"]
    found = stage(blocks.select(*block, "id", "size", "vector", "codes", "chunk")
                  .repartition(*block).sortWithinPartitions(*block)
                  .mapInArrow(_compared(least_cosine), "id long, links long, lead long"), "vector-links")

    groups = components(found.select(F.col("id").alias("a"), F.col("lead").alias("b")))
    classes = (alike.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(groups, "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
