"""Token-id files: fixed-size blocks of ids, split into byte planes and compressed.

Ids are unsigned 32-bit numbers whose high bytes hardly vary. A block's ids are transposed
into planes (all first bytes, then all second bytes, and so on, or bit by bit), each plane is
compressed by itself with zstandard, and an index beside each block says which documents begin
in it and where. The blocks are rows of a Parquet table, so that Spark's own writer commits
them, on any file system, and a lost executor costs only its unfinished blocks.

Documents lie in ascending `doc_id` order (null first; rows with equal ids in any order). Each
one ends with the end id, so an empty or null text is that one id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.chunk_tokens import chunk_tokenizer

#: Ids in a block; a multiple of 8, so that bit planes are whole bytes.
BLOCK_IDS = 65_536

_BLOCKS = ("shard int, block int, first_id long, n_ids int, docs_before long, doc_ids array<long>,"
           " doc_starts array<long>, doc_lengths array<long>, planes array<binary>")
_PARTS = "shard int, doc long, block int, doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of little-endian 32-bit ids: 4 of bytes (bits=8) or 32 of bits (bits=1)."""
    if bits == 8:
        return [plane.tobytes() for plane in ids.view("u1").reshape(-1, 4).T]
    return [np.packbits((ids >> k & 1).astype("u1")).tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of `to_planes`."""
    if len(planes) == 4:
        columns = [np.frombuffer(plane, "u1") for plane in planes]
        return np.ascontiguousarray(np.stack(columns, axis=1)).view("<u4").ravel()
    ids = np.zeros(n_ids, "<u4")
    for k, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(plane, "u1"), count=n_ids).astype("<u4") << np.uint32(k)
    return ids


def write_token_blocks(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                       block_ids: int = BLOCK_IDS, plane_bits: int = 8) -> None:
    """Encode `docs` (doc_id, text; other columns are not read) and write its blocks to `path`."""
    block_bytes = 4 * block_ids
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        encode = chunk_tokenizer(tokenizer_json).encode
        squeeze = zstandard.ZstdCompressor(level=3).compress
        shard = TaskContext.get().partitionId()
        waiting = bytearray()
        begun: list[tuple[int | None, int, int]] = []  # doc_id, first byte in waiting, ids
        block = docs_before = first_id = 0

        def take(size: int) -> pa.RecordBatch:
            nonlocal block, docs_before, first_id, begun
            ids = np.frombuffer(bytes(waiting[:size]), "<u4")
            del waiting[:size]
            own = [d for d in begun if d[1] < size]
            row = {"shard": shard, "block": block, "first_id": first_id, "n_ids": len(ids),
                   "docs_before": docs_before, "doc_ids": [d[0] for d in own], "doc_starts": [d[1] // 4 for d in own],
                   "doc_lengths": [d[2] for d in own],
                   "planes": [squeeze(p) for p in to_planes(ids, plane_bits)]}
            begun = [(d, at - size, n) for d, at, n in begun[len(own):]]
            block, first_id, docs_before = block + 1, first_id + len(ids), docs_before + len(own)
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + end
                begun.append((doc_id, len(waiting), len(ids) // 4))
                waiting += ids
                while len(waiting) >= block_bytes:
                    yield take(block_bytes)
        if waiting:
            yield take(len(waiting))

    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
        ("n_ids", pa.int32()), ("docs_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary()))])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, _BLOCKS)
     .write.option("compression", "none").parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token-id file: doc_id, start (ids before it), n_tokens, ids (binary).

    A document inside one block is cut out where the block is read. Only the parts of documents
    that cross a border between blocks are shuffled, to be joined in order.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    parts = blocks.mapInArrow(_whole_documents, _PARTS).unionByName(
        blocks.mapInArrow(_border_parts, _PARTS)
        .repartition("shard", "doc").sortWithinPartitions("shard", "doc", "block")
        .mapInArrow(_joined, _PARTS))
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # one row per written file
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids"))
                          .alias("ids_before"))
    return parts.join(before, "shard").select(
        "doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "ids")


_PART_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("doc", pa.int64()), ("block", pa.int32()), ("doc_id", pa.int64()),
    ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _part_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), _PART_SCHEMA)],
        schema=_PART_SCHEMA)


def _parts(batches: Iterator[pa.RecordBatch], crossing: bool) -> Iterator[pa.RecordBatch]:
    """What each block holds of documents that cross its borders, or its other documents."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for b in batch.to_pylist():
            docs = list(zip(b["doc_ids"], b["doc_starts"], b["doc_lengths"]))
            carried = docs[0][1] if docs else b["n_ids"]
            crosses = [at + length > b["n_ids"] for _, at, length in docs]
            if crossing and not carried and not any(crosses):
                continue
            ids = from_planes([expand(p) for p in b["planes"]], b["n_ids"]).tobytes()
            rows = [(b["shard"], b["docs_before"] + n, b["block"], doc_id, b["first_id"] + at,
                     length, ids[4 * at:4 * (at + length)])
                    for n, (doc_id, at, length) in enumerate(docs) if crosses[n] == crossing]
            if crossing and carried:
                rows.append((b["shard"], b["docs_before"] - 1, b["block"], None, None, None,
                             ids[:4 * carried]))
            if rows:
                yield _part_batch(rows)


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _parts(batches, crossing=False)


def _border_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _parts(batches, crossing=True)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents from their parts, which come in order: the first part has all but the ids."""
    first: tuple = ()
    ids: list[bytes] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if first and row[:2] != first[:2]:
                yield _part_batch([(*first[:6], b"".join(ids))])
                ids = []
            if not ids:
                first = row
            ids.append(row[6])
    if first:
        yield _part_batch([(*first[:6], b"".join(ids))])
