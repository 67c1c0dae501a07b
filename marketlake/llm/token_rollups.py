"""Running totals of documents and tokens by source, language and tokenizer version.

Changes come in batches: inserted, revised and deleted documents. A ledger keeps a signed entry
for each: a deletion takes back what the ledger has for the document, and a revision does that
and adds the new count. Totals are sums of signed entries, so a batch costs as much as its own
rows, never a count of the corpus.

A batch is committed by one small file that names its folder. A batch whose name is committed is
skipped, and what a broken run has left behind is never read, so any run can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.chunk_tokens import chunk_tokenizer
from marketlake.sources.storage import stage

KEY = ("source", "lang", "tokenizer")
_LEDGER = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
_TOTALS = "source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_json: str, version: str) -> DataFrame:
    """`docs` (doc_id, text, source, lang) as doc_id, source, lang, tokenizer, tokens."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_tokenizer(tokenizer_json).encode
        for batch in batches:
            counts = [len(encode(t or "")) // 4 for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["lang"], pa.array(counts, pa.int64())],
                names=["doc_id", "source", "lang", "tokens"])

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        counted, "doc_id long, source string, lang string, tokens long").select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """Folder of each committed batch; there is one row per batch, not per document."""
    try:
        commits = spark.read.schema("batch string, folder string").parquet(f"{store}/commits")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.batch: r.folder for r in commits.groupBy("batch").agg(F.min("folder").alias("folder")).collect()}


def _read(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    folders = [f"{store}/{folder}/{part}" for folder in _committed(spark, store).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def apply_batch(spark: SparkSession, store: str, batch: str, upserts: DataFrame | None = None,
                deletes: DataFrame | None = None) -> bool:
    """Apply one batch to the totals kept in the folder `store`; False if it was applied before.

    `upserts` (as `count_tokens` gives them) are new or revised documents, `deletes` (doc_id)
    documents that are gone. One in both is revised; one unknown is no deletion. Of several rows
    for a document and tokenizer in a batch the largest count holds. Rows without a doc_id can
    only be added.
    """
    if batch in _committed(spark, store):
        return False
    if upserts is not None:
        upserts = stage(upserts, "upserts")  # used more than once below, but counted once
    ledger = _read(spark, store, "ledger", _LEDGER)
    parts = []
    # An upsert replaces a document's count under its own tokenizer, a deletion takes back all.
    changed = [d.select(*on).distinct() for d, on in (
        (upserts, ("doc_id", "tokenizer")), (deletes, ("doc_id",))) if d is not None]
    if changed:
        taken = [ledger.join(ids, ids.columns, "left_semi").groupBy("doc_id", *KEY).agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")) for ids in changed]
        now = taken[0] if len(taken) == 1 else taken[0].unionByName(taken[1]).distinct()
        parts.append(now.where("docs != 0 or tokens != 0").select(
            "doc_id", *KEY, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens")))
    if upserts is not None:
        one = upserts.where("doc_id is not null").groupBy("doc_id", "tokenizer").agg(
            F.max(F.struct("tokens", "source", "lang")).alias("last"))
        parts.append(one.select("doc_id", "last.source", "last.lang", "tokenizer",
                                F.lit(1).cast("long").alias("docs"), "last.tokens"))
        parts.append(upserts.where("doc_id is null").select(
            "doc_id", *KEY, F.lit(1).cast("long").alias("docs"), "tokens"))
    folder = f"batches/{uuid.uuid4().hex}"
    signed = parts[0] if parts else spark.createDataFrame([], _LEDGER)
    for part in parts[1:]:
        signed = signed.unionByName(part)
    signed.write.parquet(f"{store}/{folder}/ledger")
    written = spark.read.schema(_LEDGER).parquet(f"{store}/{folder}/ledger")
    written.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(
        f"{store}/{folder}/totals")
    spark.createDataFrame([(batch, folder)], "batch string, folder string").coalesce(1).write.mode(
        "append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """source, lang, tokenizer, docs, tokens as of the last committed batch, without empty rows."""
    return _read(spark, store, "totals", _TOTALS).groupBy(*KEY).agg(
        F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0 or tokens != 0")
