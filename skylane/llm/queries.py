"""The corpus operators over a folder's tables: one function (spark, data_dir) for each query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm import bpe, decontamination, jaccard, language, linededup, quality, sharding
from skylane.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return linededup.dedupe_lines(read(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of what they decode to, to compare tokenizations by."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_and_decode(read(spark, data_dir, "documents"), tokenizer)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Documents dealt to shards of near equal bytes, each source's documents side by side."""
    placed = sharding.shard_by_size(read(spark, data_dir, "documents"), shards, "source")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word n-grams are nearly the same."""
    return jaccard.similar_groups(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(~language.held_out()))
    return language.predict(docs, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score",
                                                "rejected")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the current policy."""
    rows = quality.ledger(quality.measure(read(spark, data_dir, "documents")))
    base = F.col("failures").bitwiseAND(F.lit(quality.mask(quality.POLICIES["v1"]))) != 0
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), quality.passes().alias("kept"), "failures")
