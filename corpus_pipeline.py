"""The corpus pipeline: from raw documents to token ids ready for training.

`STAGES` lists its stages in order. Each takes (spark, docs, tables_folder), works on everything
that the stage before it kept, and returns a DataFrame that is written as Parquet and read again
as the next one's documents. All but the last return the columns of `documents`.

    quality     rejects documents that a model trained on the labels finds poor
    duplicates  keeps one of all documents with equal text
    copies      keeps one of each group of near-duplicate documents
    mixture     takes each source as often as its weight in the training mix asks for
    pieces      adds the SentencePiece ids of each document

Every stage takes null and empty texts as texts without words, and passes on null values, columns of
its own names and empty tables. Rows that share a doc_id are one document to `copies` and `mixture`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import exact_dedup, mixing, near_dedup, pieces, quality
from marketlake.llm.queries import LEAST_QUALITY, held_out, tokenizer_file, words_and_weights
from marketlake.sources.storage import stage
from marketlake.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    model = quality.train(docs, read_table(spark, tables, "labels").where(~held_out()))
    scored = quality.score_quality(docs.withColumnRenamed("score", "own_score"), model)
    return scored.where(F.col("score") >= LEAST_QUALITY).drop("score").withColumnRenamed(
        "own_score", "score").select(*docs.columns)


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group with equal text: the one with the smallest id."""
    return exact_dedup.exact_copies(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or more."""
    plan = mixing.mix_plan(words_and_weights(docs, read_table(spark, tables, "labels"))).where(
        "copies > 0").select(F.col("doc_id").alias("planned"), "copies").distinct()
    copies = plan.select("planned", F.explode(F.sequence(F.lit(1), "copies")))
    return docs.select(F.struct("*").alias("row")).join(
        copies, F.col("row.doc_id").eqNullSafe(F.col("planned"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their ids, ready to be packed into training sequences."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", reject_poor),
    ("duplicates", drop_duplicates),
    ("copies", drop_near_duplicates),
    ("mixture", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table of documents in the folder `tables`."""
    docs = read_table(spark, tables, "documents")
    for name, work in STAGES[:-1]:
        docs = stage(work(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)
