"""Quality classification: reject documents with high perplexity under a model of trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm.frames import select_id_and_text, join_group_totals
from landfall.llm.kneser_ney import compute_perplexities, train_trigram_model
from landfall.operators.joins import prepare_lookup

# Hold out one in this many trusted texts to calibrate the threshold on unseen, good-quality text.
HOLDOUT_MODULUS = 5


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.95,
    allowance_bits: float = 20.0,
    min_held_out: int = 20,
) -> DataFrame:
    """Score every document with a Kneser-Ney model trained on the documents in ``trusted_ids``.

    Each language's threshold is the ``quantile`` of the perplexities of its held-out trusted
    documents, so the rejection rate tracks the amount of low-quality text in the corpus. Languages
    with fewer than ``min_held_out`` such documents fall back to the quantile over all languages; if
    there are still too few, nothing is rejected for high perplexity. A mean over few tokens is
    noisy, so a document of n tokens may exceed the threshold by ``allowance_bits / sqrt(n)`` bits
    per token; the default is about three standard errors.

    Returns one row per input row with ``doc_id``, ``lang`` (null is treated as a separate
    language), ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``. The threshold is inclusive.
    Texts that are null or have no words get a null perplexity and are rejected. Rows that share an
    id are scored together. Rows with a null id are kept without being scored.
    """
    trusted_ids = prepare_lookup(trusted_ids.select(F.col("doc_id").cast("long")))
    trusted_docs = select_id_and_text(docs).join(trusted_ids, "doc_id", "semi")
    # Split on the text hash so that exact duplicates cannot leak into the holdout set.
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(HOLDOUT_MODULUS)) == 0
    model = train_trigram_model(trusted_docs.filter(~is_held_out))

    held_out_ids = (
        trusted_docs.filter(is_held_out)
        .select("doc_id", F.lit(True).alias("held_out"))
        .distinct()
    )
    scored_docs = written(
        docs.select(F.col("doc_id").cast("long"), F.struct("lang").alias("language"))
        .join(compute_perplexities(docs, model), "doc_id", "left")
        .join(held_out_ids, "doc_id", "left")
    )
    # Rounding leaves few distinct values, which bounds the exact quantile's aggregation state.
    log_perplexity = F.when(F.col("held_out"), F.ceil(F.log2("perplexity") * 100) / 100)
    threshold = F.when(
        F.count(log_perplexity) >= min_held_out,
        F.pow(2.0, F.percentile(log_perplexity, quantile)),
    )
    global_threshold = F.lit(scored_docs.agg(threshold).first()[0]).cast("double")
    thresholds = scored_docs.groupBy("language").agg(
        F.count("*").alias("n"),
        F.coalesce(threshold, global_threshold).alias("threshold"),
    )
    max_perplexity = F.col("threshold") * F.pow(
        2.0, allowance_bits / F.sqrt("n_tokens")
    )
    is_accepted = F.col("perplexity") <= F.coalesce(max_perplexity, F.lit(float("inf")))
    return join_group_totals(scored_docs, thresholds, "language", "doc_id").select(
        "doc_id",
        "language.lang",
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        "perplexity",
        "threshold",
        F.coalesce(is_accepted, F.col("doc_id").isNull()).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame, **options) -> DataFrame:
    """Drop rows whose id is rejected by :func:`classify_quality`, preserving all columns."""
    classified_docs = classify_quality(docs, trusted_ids, **options)
    rejected_ids = prepare_lookup(
        classified_docs.filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
