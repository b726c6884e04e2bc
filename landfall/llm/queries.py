"""Predefined queries that run the corpus operators on a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text), each as ``NAME.parquet``. The queries return
digests and counts; call the operators directly to get the cleaned texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm.decontamination import decontaminate
from landfall.llm.frames import repartition_small_input
from landfall.llm.language import identify_languages, train_language_model
from landfall.llm.lines import drop_repeated_lines
from landfall.llm.minhash import find_near_duplicates
from landfall.llm.mixing import count_words, topic_from_markers, mix_to_targets
from landfall.llm.passages import remove_fuzzy_passages
from landfall.llm.quality import classify_quality
from landfall.llm.suffix_dedup import remove_repeated_substrings

# Exponents on the current proportions: large sources are downweighted most, and low-resource
# languages are upweighted.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}

# Equivalent DuckDB queries for the results that can be expressed in SQL.
_SQL_FOLDER = Path(__file__).parent / "sql"
REPEATED_SUBSTRINGS_SQL = (_SQL_FOLDER / "repeated_substrings.sql").read_text()
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_FOLDER / "near_duplicate_groups.sql").read_text()
BENCHMARK_OVERLAP_SQL = (_SQL_FOLDER / "benchmark_overlap.sql").read_text()
REPEATED_LINES_SQL = (_SQL_FOLDER / "repeated_lines.sql").read_text()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good quality, excluding those labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``n_tokens`` columns, both derived from the text."""
    text = F.col("text")
    return docs.withColumns(
        {"topic": topic_from_markers(text), "n_tokens": count_words(text)}
    )


def sha256_hex(col_name: str) -> Column:
    """Return the SHA-256 hex digest of a string or binary column, treating null as empty."""
    return F.sha2(F.coalesce(F.col(col_name).cast("binary"), F.lit(b"")), 256)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's raked weight and copy count in a balanced sample of half the tokens."""
    docs = with_mixing_columns(read_documents(spark, data_dir))
    doc_metadata = written(docs.select("doc_id", *MIX_TARGETS, "n_tokens"))
    return mix_to_targets(doc_metadata, MIX_TARGETS)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document and return per-document stats."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha256_hex("kept").alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80 percent similarity over four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, min_percent=80
    )


def fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's passages of 50 or more words that fuzzy-match an earlier document."""
    return remove_fuzzy_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("passages").cast("long").alias("n_passages"),
        sha256_hex("text").alias("kept_sha256"),
        "passages",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fixed quarter of the corpus from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return decontaminate(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and return per-document stats."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = drop_repeated_lines(docs, min_documents=5, min_length=40)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha256_hex("text").alias("kept_sha256")
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text and whether it is kept."""
    return classify_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )
