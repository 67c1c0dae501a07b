"""The corpus jobs as queries over a folder of tables: one function per job.

Each takes (spark, tables_folder) and runs its operator with production settings over the
whole table. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    divergence,
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    pieces,
    pseudonyms,
    quality,
    resampling,
    sharding,
    token_planes,
    token_rollups,
    vectors,
)
from marketlake.sources.storage import scratch_path
from marketlake.sources.tables import read_table

#: The id that ends each document in token files.
END_ID = 2


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's file, read once here, so that executors need no copy of the folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as compressed planes of token ids, read it back, and list each document's
    place, length and checksum."""
    path = scratch_path(spark, "token-blocks")
    token_planes.write_token_blocks(read_table(spark, tables, "documents"), path,
                                    tokenizer_file("byte_bpe_50k.json").decode(), END_ID)
    return token_planes.read_token_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which row of each group stays."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "text", F.sha2(exact_dedup.normal_text(F.col("text")).cast("binary"), 256)
        .alias("text_sha256"))
    return exact_dedup.exact_copies(docs).select(
        "row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def words_and_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, source, size in words and quality weight of `docs`: documents labelled as good are
    drawn twice as readily as unlabelled ones, and bad ones half as readily."""
    quality = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return sizes.join(quality, "doc_id", "left").withColumn(
        "weight", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = words_and_weights(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return mixing.mix_plan(docs).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they spell its exact text again."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), verify=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "exact")


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


#: Documents that score below this are rejected.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables, "documents")
    model = quality.train(docs, read_table(spark, tables, "labels").where(~held_out()))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings that point almost the same way, and which vector of each stays."""
    return vectors.near_vectors(read_table(spark, tables, "embeddings"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose texts are nearly the same, and which of each stays."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"))


def pseudonyms_in_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced. The key comes from PSEUDONYM_KEY; without
    it, a fixed key gives pseudonyms that can be reproduced but also reversed by anyone."""
    key = os.environ.get("PSEUDONYM_KEY", "not a secret").encode()[:64]
    return pseudonyms.pseudonymise_texts(read_table(spark, tables, "documents"), key).select(
        "doc_id", F.size("kinds").cast("long").alias("n_values"), "kinds", "text")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """What each document's text says about its license."""
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return licenses.scan_licenses(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        listed(F.col("phrase_labels")).alias("base_labels"),
        listed(F.concat("phrase_labels", "notice_labels")).alias("labels"), "score")


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version: the whole corpus goes in
    as one batch, then documents labelled as toxic are withdrawn in another."""
    store = scratch_path(spark, "token-totals")
    counts = token_rollups.count_tokens(read_table(spark, tables, "documents"), tokenizer_file(
        "byte_bpe_50k.json").decode(), "byte_bpe_50k")
    token_rollups.apply_batch(spark, store, "corpus", upserts=counts)
    token_rollups.apply_batch(spark, store, "toxic", deletes=read_table(spark, tables, "labels").where(
        "toxic = 1").select("doc_id"))
    return token_rollups.totals(spark, store)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, tables, "documents"))


def target_resample(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark's texts."""
    return resampling.resample(read_table(spark, tables, "documents"),
                               read_table(spark, tables, "benchmark"))


def even_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sixteen shards of equal size in bytes, with copies side by side."""
    return sharding.shard_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
