"""Writing a table into many small folders on a mounted file system.

Hadoop's client for mounted file systems starts a process for every folder and file it makes, to
set their permissions. A layer with a folder per ticker and day then spends nearly all its time
there. So where the layer lies on such a file system, tasks write the folders' files themselves,
in the layout and with the names that Spark's own partitioned writer gives them. Nothing stored is
replaced or removed here: that is left to Spark's writer, as are all other file systems.
"""

from __future__ import annotations

import csv
import io
import os
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.storage import remove_own, scratch_path

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_KEY = "_folder_"
#: Letters of a CSV file that a task keeps before it writes them.
TEXT_AT_ONCE = 1_000_000
#: Files that a task opens or saves at a time: on a network's file system most of the time is spent waiting.
FILES_AT_ONCE = 16


def mounted_path(spark: SparkSession, root: str) -> str | None:
    """The path of `root` on a file system that is mounted on all machines; None on any other."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        return None
    return files.makeQualified(path).toUri().getPath()


def is_new(mounted: str) -> bool:
    """Whether no partition folder is stored under a mounted path."""
    return not os.path.isdir(mounted) or not any("=" in f.name for f in os.scandir(mounted))


@lru_cache(100_000)
def folder_name(column: str, value: str | None) -> str:
    """A partition folder's name, escaped as Spark does."""
    escaped = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value or "")
    return f"{column}={escaped or NO_VALUE}"


def at_once(work: Callable[[Any], Any], items: Iterable) -> Iterator:
    """The results of `work` on each item, in order; some items are worked on at the same time."""
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        running: deque = deque()
        for item in items:
            running.append(pool.submit(work, item))
            if len(running) > 2 * FILES_AT_ONCE:
                yield running.popleft().result()
        while running:
            yield running.popleft().result()


def _with_keys(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.select("*", *[F.col(c).cast("string").alias(_KEY + c) for c in by])


def _runs(batch: pa.RecordBatch, by: list[str]) -> Iterator[tuple[str, int, int]]:
    """Folder, first row and end of each run of rows that belong to one folder."""
    keys = [batch.column(batch.schema.get_field_index(_KEY + c)) for c in by]
    if batch.num_rows:
        ends = np.unique(np.concatenate([pc.run_end_encode(k).run_ends.to_numpy() for k in keys]))
        starts = np.concatenate([[0], ends[:-1]])
        names = zip(*[[folder_name(c, v) for v in k.take(pa.array(starts)).to_pylist()] for c, k in zip(by, keys)])
        yield from zip(map("/".join, names), starts.tolist(), ends.tolist())


def add_folders(rows: DataFrame, root: str, by: list[str], file_format: str, rows_per_file: int | None = None) -> None:
    """Add `rows` to the partition folders `by` under the mounted path `root`, as "csv" or "parquet".

    Rows should come sorted by folder within each partition; each partition writes one file per
    folder, or more with `rows_per_file`. A task that is run again writes the same files again.
    """
    os.makedirs(root, exist_ok=True)
    _written(rows, root, by, file_format, rows_per_file).write.format("noop").mode("overwrite").save()


def replace_folders(rows: DataFrame, root: str, by: list[str], file_format: str) -> DataFrame | None:
    """Put `rows` in place of what their partition folders `by` under the mounted path `root` hold.

    All rows of a folder must lie in one partition, sorted by folder, and must not be read from `root`.
    Returns the rows of folders that hold more than one file, which are still to be replaced.
    """
    spark = rows.sparkSession
    kept = scratch_path(spark, "kept-folders")
    _written(rows, root, by, file_format, replace=True).write.parquet(kept)
    folders = spark.read.schema(", ".join(f"`{_KEY}{c}` string" for c in by)).parquet(kept)
    if folders.isEmpty():
        remove_own(spark, kept)
        return None
    same = [F.col(c).cast("string").eqNullSafe(F.col(_KEY + c)) for c in by]
    return rows.join(folders, same, "left_semi")


def _written(rows: DataFrame, root: str, by: list[str], file_format: str, rows_per_file: int | None = None,
             replace: bool = False) -> DataFrame:
    """Writes `rows` once it is computed; holds the folders that could not be replaced."""
    run = uuid.uuid4().hex
    columns = [c for c in rows.columns if c not in by]
    open_file = {"csv": _CsvFile, "parquet": _ParquetFile}[file_format]
    keys = [_KEY + c for c in by]

    def whole(batches: Iterator[pa.RecordBatch], left: list[pa.RecordBatch]) -> Iterator[_File]:
        task, current, out, written, files = TaskContext.get(), None, None, 0, 0
        for batch in batches:
            data, not_replaced = batch.select(columns), []
            values = open_file.rows(data)
            for folder, start, end in _runs(batch, by):
                while start < end:
                    if folder != current or written == rows_per_file:
                        if out:
                            yield out
                        name = f"part-{task.partitionId():05d}-{run}-{files:06d}.{file_format}"
                        name = _only_file(f"{root}/{folder}", name) if replace else name
                        out = open_file(f"{root}/{folder}", name, task.taskAttemptId(), data.schema) if name else None
                        current, written, files = folder, 0, files + 1
                        if not out:
                            not_replaced.append(start)
                    stop = end if rows_per_file is None else min(end, start + rows_per_file - written)
                    if out:
                        out.write(values[start:stop])
                    written += stop - start
                    start = stop
            if not_replaced:
                left.append(batch.select(keys).take(pa.array(not_replaced)))
        if out:
            yield out

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[pa.RecordBatch] = []
        for _ in at_once(lambda file: file.close(), whole(batches, left)):
            pass
        yield from left

    return _with_keys(rows, by).mapInArrow(write, ", ".join(f"`{k}` string" for k in keys))


def _only_file(folder: str, new: str) -> str | None:
    """The name of a folder's only file, or `new` if it has none; None if it has several or a checksum."""
    try:
        stored = os.listdir(folder)
    except FileNotFoundError:
        return new
    # A stopped task may have left a part of a file.
    stored = [name for name in stored if name.endswith(".crc") or name[0] not in "._"]
    return new if not stored else stored[0] if len(stored) == 1 else None


class _File:
    """A file that gets its name once it is whole."""

    def __init__(self, folder: str, name: str, attempt: int, schema: pa.Schema):
        self.folder, self.path, self.part = folder, f"{folder}/{name}", f"{folder}/.{name}.{attempt}"
        self.start(schema)

    def make_folder(self) -> None:
        try:
            os.mkdir(self.folder)
        except (FileExistsError, FileNotFoundError):
            os.makedirs(self.folder, exist_ok=True)


class _CsvFile(_File):
    @staticmethod
    def rows(batch: pa.RecordBatch) -> list[tuple]:
        return list(zip(*[c.to_pylist() for c in batch.columns]))

    def start(self, schema: pa.Schema) -> None:
        self.text, self.begun = io.StringIO(newline=""), False
        self.lines = csv.writer(self.text, lineterminator="\n")
        self.lines.writerow(schema.names)

    def write(self, rows: list[tuple]) -> None:
        self.lines.writerows(rows)
        if self.text.tell() > TEXT_AT_ONCE:
            self.save()

    def save(self) -> None:
        if not self.begun:
            self.make_folder()
        with open(self.part, "ab" if self.begun else "wb") as out:
            out.write(self.text.getvalue().encode())
        self.begun = True
        self.text.seek(0)
        self.text.truncate()

    def close(self) -> None:
        self.save()
        os.replace(self.part, self.path)


class _ParquetFile(_File):
    @staticmethod
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch

    def start(self, schema: pa.Schema) -> None:
        self.make_folder()
        # In files this small, dictionaries of numbers take longer to write and read than the numbers.
        texts = [field.name for field in schema if pa.types.is_string(field.type)]
        self.out = pq.ParquetWriter(self.part, schema, use_dictionary=texts, store_schema=False)

    def write(self, rows: pa.RecordBatch) -> None:
        self.out.write_batch(rows)

    def close(self) -> None:
        self.out.close()
        os.replace(self.part, self.path)


def with_stored(rows: DataFrame, root: str, by: list[str]) -> DataFrame:
    """`rows` with column stored: whether their partition folder exists under the mounted path `root`."""
    columns = rows.columns

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = np.zeros(batch.num_rows, bool)
            for folder, start, end in _runs(batch, by):
                stored[start:end] = os.path.isdir(f"{root}/{folder}")
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(stored)], [*columns, "stored"])

    schema = rows.select("*", F.lit(False).alias("stored")).schema
    return _with_keys(rows, by).mapInArrow(look, schema)
