r"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are equal when they are identical after each run of white space (`[\x20\x09-\x0D]+`)
becomes one space; null counts as empty. Texts are split by length and first bytes, and every
group of two or more again by its next, longer stretch of bytes, until it is alone or its text
has ended. Groups are told apart by the bytes themselves, so equality needs no digest.

Each split counts its groups with partial aggregation, so a group with a third of all rows
costs one counter per task, and only groups of two or more are carried on. Digits grow 16-fold,
so even texts of gigabytes take a handful of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.storage import stage

#: Bytes that the first split looks at, and how much longer each further stretch is.
FIRST_DIGIT = 64
GROWTH = 16


def normal_text(text: Column) -> Column:
    """The text as it is compared."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(docs: DataFrame, first_digit: int = FIRST_DIGIT) -> DataFrame:
    """One row per row of `docs` (doc_id, text, any others): row, keep_id, group_size, kept.

    `row` is the input row as a struct, so no column can clash. Of equal texts the row with the
    smallest doc_id is kept (null only if there is no other); of rows that repeat that doc_id,
    one. An empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    text = normal_text(F.col("row.text")).cast("binary")
    keyed = rows.select("row", F.octet_length(text).alias("size"),
                        F.substring(text, 1, first_digit).alias("digit"))
    shared = keyed.groupBy("size", "digit").count().where("count > 1").drop("count")
    done = [keyed.join(shared, ["size", "digit"], "left_anti").select(
        "row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))]

    # row_no tells repeated rows apart; it is written down, so a retried task can't change it.
    left = stage(keyed.join(shared, ["size", "digit"]).select(
        "row", "size", F.col("digit").alias("part"), F.monotonically_increasing_id()
        .alias("row_no")), "dedup-0")
    key, offset, length, level = ["size", "part"], first_digit, first_digit * GROWTH, 0
    while not left.isEmpty():
        level += 1
        keyed = left.withColumn("digit", F.substring(text, offset + 1, length))
        groups = keyed.groupBy(*key, "digit").agg(
            F.count("*").alias("group_size"),
            F.min(F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), "row_no"))
            .alias("first"))
        split = stage(
            keyed.join(groups.where("group_size > 1"), [*key, "digit"], "left").select(
                "row", "size", "row_no", "group_size", F.col("first.doc_id").alias("keep_id"),
                F.col("first.row_no").alias("part")), f"dedup-{level}")
        offset, length = offset + length, length * GROWTH
        alone = F.col("group_size").isNull()
        done.append(split.where(alone | (F.col("size") <= offset)).select(
            "row", F.when(alone, F.col("row.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (alone | (F.col("part") == F.col("row_no"))).alias("kept")))
        left = split.where(~alone & (F.col("size") > offset)).select(
            "row", "size", "part", "row_no")
        key = ["part"]
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
