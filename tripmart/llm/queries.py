"""Queries that run the operators on the ``documents``, ``labels`` and ``benchmark`` tables in a directory.

Where an operator returns text or token ids, the query returns digests instead, which are small enough
to store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.corpus import read_table
from tripmart.llm.decontamination import find_contamination
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.near_duplicates import NearDuplicateDetector
from tripmart.llm.packing import pack_pieces
from tripmart.llm.quality import evaluate_quality, learn_quality_rules
from tripmart.llm.repeats import RepeatRemover
from tripmart.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from tripmart.llm.toxicity import score_toxicity, train_toxicity_chain

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
PASSAGE_WORDS = 50


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return NearDuplicateDetector().classify(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licence matches with their coverage and span; documents with no match get nulls."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("matches")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a training sequence and an offset."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize the result for each document."""
    return _removal_digests(
        RepeatRemover().remove(read_table(spark, data_dir, "documents"))
    )


def repeats_and_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and flag documents that share 50 consecutive words with another."""
    deduped = RepeatRemover().remove(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    return _removal_digests(deduped, "shares_passage")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier chain trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    )


def _removal_digests(deduped: DataFrame, *extra_cols: str) -> DataFrame:
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *extra_cols,
    )
