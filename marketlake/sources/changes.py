"""The log of changed bars between Silver and Gold.

A job that changes Silver first saves the changed bars here. They are settled once Gold, and what
is derived from it, is up to date. So a job may stop between any two writes: the next one finds
what was left and applies it. Applying an entry twice, or one whose bars never reached Silver, does
no harm, since Gold is recomputed from Silver itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import SILVER_COLUMNS, SILVER_SCHEMA

_SETTLED = "_settled"


#: Changes of Silver that Gold has to follow, and changes that Silver itself has yet to take.
FOR_GOLD, FOR_SILVER = "_changes", "_planned"


def save(changed: DataFrame, silver_root: str, log: str = FOR_GOLD) -> str:
    """Save changed Silver bars as a new entry; returns its folder."""
    entry = f"{silver_root.rstrip('/')}/{log}/{uuid.uuid4().hex}"
    changed.select(*SILVER_COLUMNS).write.parquet(entry)
    return entry


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found, jvm.org.apache.hadoop.fs.Path


def pending(spark: SparkSession, silver_root: str, log: str = FOR_GOLD) -> list[str]:
    """Folders of the complete entries that are not settled."""
    fs, root, path = _files(spark, f"{silver_root.rstrip('/')}/{log}")
    if not fs.exists(root):
        return []
    entries = [status.getPath() for status in fs.listStatus(root)]
    return [entry.toString() for entry in entries
            if fs.exists(path(entry, "_SUCCESS")) and not fs.exists(path(entry, _SETTLED))]


def read(spark: SparkSession, entries: list[str]) -> DataFrame:
    """The bars of some entries."""
    return spark.read.schema(SILVER_SCHEMA).parquet(*entries) if entries else spark.createDataFrame([], SILVER_SCHEMA)


def settle(spark: SparkSession, entries: list[str]) -> None:
    """Mark entries as applied."""
    for entry in entries:
        fs, _, path = _files(spark, entry)
        fs.create(path(f"{entry}/{_SETTLED}"), True).close()
