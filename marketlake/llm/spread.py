"""Joins and running totals that no frequent key and no single order sends through one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.sources.storage import stage

#: A group that holds more than one row in so many is joined by broadcast. There can't be more
#: such groups than this.
LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, n_rows: int) -> DataFrame:
    """`rows` with the columns of their group, and without rows that have none.

    `groups` has one row per `key`, whose column `size` says how many of the `n_rows` rows belong to
    it. Large groups, of which there are at most `LARGE_GROUPS`, are sent to where the rows are; the
    rest are shuffled with their rows, of which a key then has one in a thousand at most.
    """
    columns = [c for c in groups.columns if c != key]
    is_large = F.col(size) * LARGE_GROUPS > n_rows
    packed = groups.select(F.col(key).alias("_key"), F.struct(*columns).alias("_group"), is_large.alias("_large"))
    large = packed.where("_large").select("_key", F.col("_group").alias("_found"))
    known = rows.join(F.broadcast(large), F.col(key) == F.col("_key"), "left").drop("_key")
    # Rows that have found their group only pass by: _lane spreads them, and no group is there.
    lane = F.when(F.col("_found").isNull(), 0).otherwise(1 + F.pmod(
        F.xxhash64(*rows.columns), F.lit(1_000_000))).cast("int")
    others = packed.where("not _large").select("_key", "_group", F.lit(0).alias("_at"))
    return (known.withColumn("_lane", lane)
            .join(others, (F.col(key) == F.col("_key")) & (F.col("_lane") == F.col("_at")), "left")
            .withColumn("_group", F.coalesce("_found", "_group")).where("_group is not null")
            .select(*rows.columns, *[F.col(f"_group.{c}").alias(c) for c in columns]))


def running_totals(rows: DataFrame, order: list[Column], value: str) -> DataFrame:
    """`rows` with column before: the sum of column `value` (long) over all rows that come earlier.

    The order is cut into ranges, one a task. Each adds up its own rows in a stream, and what the
    earlier ranges hold is added when the result is read again.
    """
    names = rows.columns
    at = names.index(value)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            until = total + np.cumsum(batch.column(at).to_numpy(zero_copy_only=False), dtype="i8")
            before = np.concatenate([[total], until[:-1]]) if len(until) else until
            total = int(until[-1]) if len(until) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(until), pa.int64()), pa.array(before, pa.int64())],
                names=[*names, "_part", "before"])

    placed = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        added, StructType([*rows.schema, StructField("_part", LongType()), StructField("before", LongType())])),
        "running")
    sums = placed.groupBy("_part").agg(F.sum(value).alias("_sum"))  # one row per task
    earlier = sums.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_earlier"))
    return placed.join(earlier, "_part").select(
        *names, (F.col("before") + F.col("_earlier")).alias("before"))
