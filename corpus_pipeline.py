"""Five-stage pipeline that builds a training mixture from raw documents. Part of ``landfall.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm.decontamination import decontaminate
from landfall.llm.frames import (
    repartition_small_input,
    pack_extra_columns,
    unpack_extra_columns,
)
from landfall.llm.lines import drop_repeated_lines
from landfall.llm.minhash import drop_near_duplicates
from landfall.llm.mixing import mix_to_targets
from landfall.llm.quality import drop_low_quality
from landfall.llm.queries import (
    MIX_TARGETS,
    read_table,
    read_trusted_ids,
    with_mixing_columns,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with much higher perplexity than the trusted documents."""
    return drop_low_quality(
        repartition_small_input(docs), read_trusted_ids(spark, sf_dir)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that become blank as a result."""
    cleaned_df = drop_repeated_lines(pack_extra_columns(docs))
    became_blank = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return _unpack_with_updated_text(cleaned_df.filter(~became_blank), docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly benchmark text."""
    cleaned_df = decontaminate(
        pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_with_updated_text(cleaned_df.filter(~F.col("discarded")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document, with its training repeat count in ``copies``."""
    return (
        mix_to_targets(with_mixing_columns(docs), MIX_TARGETS)
        .filter("sampled")
        .drop("sampled")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _unpack_with_updated_text(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore all columns of ``docs``, recomputing ``n_chars`` (if present) from the new text."""
    overrides = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_extra_columns(packed_df, docs, overrides)
