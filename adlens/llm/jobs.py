"""Text and vector jobs over a folder of tables; each takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import (
    bpe, context_trees, cotraining, credentials, divergence, grid_join, jaccard, language, line_dedup, mixing, perplexity, sharding,
)
from adlens.sources.tables import read_table


def rank_path() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    return bpe.round_trip_digests(read_table(spark, root, "documents"), rank_path())


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document for a mixture of 150% of the corpus."""
    return mixing.mixture(read_table(spark, root, "documents"))


def interleaved_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 16 shards with the same mixture of sources."""
    return sharding.even_shards(read_table(spark, root, "documents"))


def perplexity_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and an n-gram perplexity verdict for every document."""
    return perplexity.judged(read_table(spark, root, "documents"))


def context_tree_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and context-tree log10 probabilities of every document."""
    return context_trees.scored(read_table(spark, root, "documents"))


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language with a calibrated probability."""
    return language.predicted(read_table(spark, root, "documents"))


def quality_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, and whether it is kept."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return cotraining.judged(docs, labels).select("doc_id", "quality_score", "kept")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by pattern and by format."""
    return credentials.reported(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's near duplicates by cosine, as a count and a component."""
    return grid_join.near_vectors(read_table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles overlap by 85% or more."""
    return jaccard.similar_texts(read_table(spark, root, "documents"), 4, 85)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines that no earlier document holds, as counts and a digest."""
    return line_dedup.dropped_line_counts(read_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their use of words."""
    return divergence.divergence(read_table(spark, root, "documents"))
