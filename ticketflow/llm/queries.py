"""Each document operator applied to whole tables of a folder.

The functions take a session and a folder with ``documents.parquet`` and, where
needed, ``labels.parquet`` and ``benchmark.parquet``. Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import (alignment, byte_bpe, context_tree, decontamination, pii, quality_classifier, quality_rules,
                            secret_scan, simhash, substring_dedup, token_counts, toxicity)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"

# Scores from here on predict label 1.
PREDICT_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the fold whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def _predicted(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learned from four fifths of the labels."""
    held_out = _fold(5, 0)
    return _predicted(quality_classifier.score_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"), usable=~held_out), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    return simhash.group_near_duplicates(table(spark, folder, "documents"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of words and of unigram tokens of each document, with piece scores learned from all documents."""
    documents = table(spark, folder, "documents")
    with open(tokenizer_file(PIECE_FILE), "rb") as model:
        scores = token_counts.learn_scores(documents, token_counts.read_scores(model.read()))
    return token_counts.count_tokens(documents, scores)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score per document, learned from three quarters of the labels."""
    held_out = _fold(4, 2)
    return _predicted(toxicity.score_toxicity(
        table(spark, folder, "documents"), table(spark, folder, "labels"), usable=~held_out), held_out)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return pii.find_personal_data(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), byte_bpe.read_ranks(tokenizer_file(RANK_FILE)))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.scan_secrets(table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each text is under a model learned from six sevenths of the documents."""
    held_out = _fold(7, 2)
    scores = context_tree.score_texts(table(spark, folder, "documents"), learn=~held_out)
    return scores.withColumn("held_out", held_out)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    with open(tokenizer_file(BYTE_LEVEL_FILE), encoding="utf-8") as first, open(tokenizer_file(PIECE_FILE), "rb") as second:
        return alignment.align_tokens(table(spark, folder, "documents"), first.read(), second.read())
