"""Jobs of ``(spark, root)`` that apply the corpus operators to the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.llm import (
    decontamination,
    embedding_dedup,
    line_dedup,
    mixing,
    quality,
    repeated_bytes,
    shingle_join,
    token_alignment,
    token_counts,
    toxicity,
    vector_codes,
    web_archive,
)
from yearwise.sinks.workspace import new_run_dir
from yearwise.sources.tables import read_table


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document by shared word shingles."""
    return shingle_join.near_duplicates(read_table(spark, root, "documents"))


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that occur twice."""
    return repeated_bytes.remove_repeats(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.benchmark_matches(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without line runs that an earlier one has."""
    return line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of the sources takes every document."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; the vocabulary defaults to one in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(read_table(spark, root, "documents"), vocabulary)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of every embedding."""
    return embedding_dedup.similar_vectors(read_table(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, root, "labels")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record, read back from WARC archives written to the shared folder."""
    path = new_run_dir(spark, "archives")
    web_archive.write_archives(read_table(spark, root, "pages"), path)
    return web_archive.read_archives(spark, path).drop("payload", "url")


def aligned_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How every document's tokens under two vocabularies fit; they lie in ``TOKENIZER_DIR`` by default."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"), os.path.join(
        folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    # Each group ends with one linked pair.
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("n_groups", F.col("n_links"))
    return token_alignment.link_strength(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of every embedding and what they lose."""
    coded = vector_codes.encode_vectors(read_table(spark, root, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", F.sha2("codebooks", 256).alias("codebooks_sha256"))
