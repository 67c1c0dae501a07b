"""Connected components of a table of links, without collecting links or components anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.storage import stage


#: Links that a task contracts at a time, which bounds its memory.
AT_ONCE = 1_000_000


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links at hand as stars: each id with the smallest that they lead it to."""
    def stars() -> pa.RecordBatch:
        ids, ends = np.unique(np.concatenate(waiting, axis=1), return_inverse=True)
        a, b = ends.reshape(2, -1)
        lead = np.arange(len(ids))
        while (lead[a] != lead[b]).any():
            low = np.minimum(lead[a], lead[b])
            for end in (a, b):  # roots too take the smaller id, so whole stars move at once
                np.minimum.at(lead, lead[end], low)
                np.minimum.at(lead, end, low)
            while (lead != lead[lead]).any():
                lead = lead[lead]
        leaf = lead != np.arange(len(ids))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[leaf]), pa.array(ids[lead[leaf]])], names=["a", "b"])

    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(w.shape[1] for w in waiting) >= AT_ONCE:
            yield stars()
            waiting = []
    if waiting:
        yield stars()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").where("b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """For `links` (a, b): id and component_id, the smallest id that links lead to.

    Ids without links have no row; links with null or with one id twice count for nothing.
    Each task first contracts about a million links. Then large and small stars alternate until each
    component is a star around its smallest id, which takes at most about as many steps as the
    logarithm of the number of ids. Minima are combined before each shuffle, so an id with any
    number of links is no hot spot.
    """
    links = links.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = stage(links.repartition(links.count() // AT_ONCE + 1).mapInArrow(
        _contracted, "a long, b long"), "links")
    while True:
        ends = links.select("a", F.lit(1).alias("leaf"), F.lit(0).alias("hub")).unionByName(
            links.select(F.col("b").alias("a"), F.lit(0).alias("leaf"), F.lit(1).alias("hub")))
        no_star = ends.groupBy("a").agg(F.sum("leaf").alias("leaf"), F.max("hub").alias("hub")).where(
            "leaf + hub > 1")
        if no_star.isEmpty():
            break
        links = stage(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
