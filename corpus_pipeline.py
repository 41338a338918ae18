"""From raw documents to training tokens: the corpus operators applied one after the other.

Each stage takes the documents that the one before kept and returns documents with the
same columns; the last returns tokens. ``run`` writes every stage's result as Parquet to the
shared work folder and reads it back, so a later failure repeats no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm import bpe, decontamination, jaccard, language, linededup
from skylane.session import fresh_work_dir
from skylane.sources.tables import table_path

SCRAP = 0.2      # the share of a text that must be left for it to be a document of its own


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach; set ``lang`` to the prediction."""
    guess = language.predict(docs, language.train(docs.where(~language.held_out())))
    kept = guess.where("NOT rejected").select("doc_id", "lang_pred")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (rows.join(kept, F.col("doc.doc_id") == kept["doc_id"])
            .select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; drop documents of which a fifth or less is left.

    What remains of a near-copy would otherwise stay behind as a scrap that no longer resembles its original.
    """
    before = max(docs.columns, key=len) + "_before"       # a name that no column has
    sized = docs.withColumn(before, F.length("text"))
    clean = linededup.dedupe_lines(sized).where(
        (F.col("removed_lines") == 0) | (F.length(F.regexp_replace("text", "^\\s+|\\s+$", "")) > F.col(f"`{before}`") * SCRAP))
    return clean.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                          for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: 80 % of their five-word shingles are shared."""
    first = jaccard.similar_groups(docs, percent=80, words=5).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaks = decontamination.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token numbers of each document, and the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_and_decode(docs, tokenizer).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    work = fresh_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
