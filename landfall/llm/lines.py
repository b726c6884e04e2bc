"""Line deduplication: drop the boilerplate lines that many documents share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm.frames import (
    select_id_and_text,
    join_group_totals,
    pack_extra_columns,
    unpack_extra_columns,
)
from landfall.operators.joins import prepare_lookup

_WHITESPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    Of the documents containing such a line, only the one with the largest id keeps it. Texts are
    split on line feeds. Lines are compared by a 128-bit hash after stripping ASCII whitespace and
    lowercasing A to Z. Lines under ``min_length`` code points after stripping are always kept.

    Returns every input row and column with ``text`` cleaned, plus ``n_lines`` (before dropping) and
    ``n_dropped``, which overwrite existing columns of those names. A null or empty text counts as
    one empty line and is left unchanged. Rows that share an id count as one document, and each is
    cleaned. Rows with a null id are neither counted nor changed.
    """
    # The text hash distinguishes rows that share an id but have different line positions.
    text_hash = F.xxhash64("text").alias("version")
    stripped = F.btrim(F.col("line"), F.lit(_WHITESPACE))
    lines = written(
        select_id_and_text(docs)
        .filter(F.col("doc_id").isNotNull())
        .select("doc_id", text_hash, "text")
        .select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .filter(F.length(stripped) >= min_length)
        .select("doc_id", "version", "position", _ascii_lower(stripped).alias("key"))
        .select(
            "doc_id", "version", "position", _hash128(F.col("key")).alias("line_hash")
        )
    )
    # Partial aggregation reduces a hot key to one row per task before the second shuffle.
    frequent_lines = (
        lines.groupBy("line_hash")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n") >= min_documents)
    )
    positions_to_drop = prepare_lookup(
        join_group_totals(lines, frequent_lines, "line_hash", "doc_id")
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )
    annotated_docs = (
        pack_extra_columns(docs)
        .select("*", text_hash)
        .join(positions_to_drop, ["doc_id", "version"], "left")
        .withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
    )
    cleaned_text = _join_lines_excluding(F.col("lines"), F.col("dropped"))
    output_columns = {
        "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    return unpack_extra_columns(annotated_docs, docs, output_columns)


def _join_lines_excluding(lines: Column, positions: Column) -> Column:
    """Join ``lines`` with line feeds, skipping those at ``positions``.

    ``lines`` is bound to a lambda variable first. A filter on the result would otherwise inline
    its expression into the loop, splitting the whole text once per line.
    """

    def join_remaining(bound_lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(bound_lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda idx: bound_lines[idx]), "\n"
        )

    return F.transform(F.array(lines), join_remaining)[0]


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate``, but is only equivalent for pure ASCII text.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _hash128(text: Column) -> Column:
    """Return a 128-bit hash, since 64 bits would produce collisions across a trillion lines."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )
