r"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a target of words, its share by weight of the whole mix, up to a number of
epochs over its own words; what a source can't take is shared again among the others. A
document is taken once for every complete epoch of its source. The rest of the target is drawn
without replacement: each document gets an exponential key divided by its quality weight, and
documents are taken in the order of their keys until their words fill the budget.

No source is ever sorted as a whole, so one may hold any part of all rows. Keys are dealt into
ranges, whose words are added up per source; the ranges below the budget are taken, and only
the one in which the budget ends is sorted. Keys come from a hash of the document's id, so a
rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.storage import stage

#: Ranges of keys per source; the one that is sorted holds about one in so many of its rows.
KEY_RANGES = 4096
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    r"""Number of `[^\x20\x09-\x0D]+` in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float, max_epochs: float,
                   weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Targets for `sizes` (source, source_size; one row per source): adds target.

    Sources fill up in the order of limit to weight. If the first k are capped, the others get
    `level` words per unit of weight. That level rises with k as long as the next source is full
    too, and falls after, so its maximum is where sharing the excess again and again ends. One
    row per source is sorted, not the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    ranked = (sizes
              .withColumn("weight", F.element_at(
                  F.array(*map(F.lit, weights)),
                  ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("fills_at", F.col("limit") / F.col("weight")))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(total_share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def mix_plan(docs: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0,
             seed: int = 17) -> DataFrame:
    """How often the mix takes each row of `docs` (doc_id, source, size, weight).

    Returns doc_id, source, size, source_size, target, copies. `size` is the
    document's number of words, `weight` its quality weight; null, negative or zero counts as 1. Documents without words are taken in
    complete epochs only. Rows with the same doc_id share their key. A null source is a source
    of its own. An empty table gives an empty plan.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(1.0)
    sized = stage(docs.select(
        "doc_id", "source", "size",
        (-F.log(uniform) / weight).alias("key"))
        .withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES)), "mix-sizes")

    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             total_share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0)).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    in_order = Window.partitionBy("source").orderBy("key_range")
    plan = stage(ranges.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(
        F.col("source"))).drop("s").withColumn(
        "before", F.sum("range_size").over(in_order) - F.col("range_size")), "mix-ranges")

    rows = sized.withColumnsRenamed({"source": "s", "key_range": "r"}).join(
        plan, F.col("s").eqNullSafe(F.col("source")) & (F.col("r") == F.col("key_range"))).drop("s", "r")
    left = F.col("budget") - F.col("before")
    ends_here = (left > 0) & (left < F.col("range_size"))
    drawn = Window.partitionBy("source", "key_range").orderBy("key", "doc_id")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    whole = rows.where(~ends_here).select(
        *columns, (F.col("epochs") + ((left > 0) & (F.col("size") > 0)).cast("int"))
        .cast("int").alias("copies"))
    # A document is taken if the budget reaches past its middle: the nearest it can come.
    cut = rows.where(ends_here).withColumn("until", F.sum("size").over(
        drawn.rowsBetween(Window.unboundedPreceding, 0))).select(
        *columns, (F.col("epochs") + ((F.col("size") > 0) & (
            F.col("until") - F.col("size") / 2 <= left)).cast("int")).cast("int").alias("copies"))
    return whole.unionByName(cut)
