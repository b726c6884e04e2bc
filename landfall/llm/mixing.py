"""Resample a corpus to target shares using iterative proportional fitting in pure Spark SQL.

Documents are aggregated into cells, one per combination of dimension values. Cell weights are
raked until the token shares along every dimension meet their targets (Deming and Stephan, 1940),
and each document is then sampled at its cell's rate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.functions.names import exact_column
from landfall.llm.frames import join_group_totals
from landfall.operators.joins import materialize_with_size

# Cell tables up to this size are raked in a single task, which saves three shuffles per sweep.
ONE_TASK_BYTES = 8 * 1024 * 1024
_SWEEPS_PER_JOB = 5

# Marker strings for a few broad topics, used for corpora without topic labels.
TOPIC_MARKERS = {
    "legal": ("Copyright", "copyright", "License", "license", "rights reserved"),
    "technical": ("_key", "_KEY", "token", "password", "function", "import "),
    "web": ("http", "www.", "cookie", "Subscribe", "@"),
}

log = logging.getLogger(__name__)


def count_words(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def topic_from_markers(
    text: Column, markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS
) -> Column:
    """Return the first topic with a marker in the text, or ``general`` if none matches."""
    topic_matches = [
        F.when(text.contains(marker), topic)
        for topic in markers
        for marker in markers[topic]
    ]
    return F.coalesce(*topic_matches, F.lit("general"))


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str | None, float] | float],
    tokens: str = "n_tokens",
    fraction: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample ``fraction`` of the tokens so that every dimension matches its target shares.

    ``targets`` maps each column to a share per value, or to an exponent applied to the current
    shares (1 preserves them, 0 makes them uniform). Shares are normalized to sum to 1 over the
    values that have tokens. Null is treated as a regular value, and values without a share are
    never sampled. Null or negative token counts are treated as 0. If the non-empty cells cannot
    satisfy all targets, a warning is logged and the weights after ``max_sweeps`` are used; these
    satisfy the targets of the last dimension.

    Returns every input row with these columns added, replacing any of the same name:
    ``weight`` (the raking factor for its tokens; 0 in a cell without tokens), ``probability`` (of
    being sampled), ``copies`` and ``sampled`` (at least one copy). A row has ``fraction * weight``
    copies on average, so underrepresented cells are oversampled to reach their targets. Sampling
    depends only on ``seed``, ``doc_id``, cell and token count: rows that match on these, including
    null ids, get the same result, and recomputing a partition is deterministic.
    """
    if not targets or fraction < 0:
        raise ValueError(
            "Mixing needs at least one dimension and a fraction that is not negative"
        )
    dimensions = {f"d{index}": name for index, name in enumerate(targets)}
    dimension_cols = [
        exact_column(name).cast("string").alias(key) for key, name in dimensions.items()
    ]
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(*dimension_cols).alias("cell"),
        F.greatest(exact_column(tokens).cast("long"), F.lit(0)).alias("tokens"),
    )
    cells = rows.groupBy("cell").agg(
        F.count("*").alias("n"), F.sum("tokens").alias("tokens")
    )
    targets_by_key = {key: targets[name] for key, name in dimensions.items()}
    weights = _RakingTable(cells).rake(targets_by_key, tolerance, max_sweeps)

    rate = F.col("weight") * fraction
    sample_hash = F.xxhash64(F.lit(seed), "row.doc_id", "cell", "tokens")
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    copies = F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")
    output_cols = {
        "weight": F.col("weight"),
        "probability": F.least(rate, F.lit(1.0)),
        "copies": copies,
        "sampled": copies > 0,
    }
    return join_group_totals(
        rows.withColumn("draw", sample_hash), weights, "cell", "draw"
    ).select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in output_cols
        ),
        *(column.alias(name) for name, column in output_cols.items()),
    )


class _RakingTable:
    """Contingency table for raking. The ``mass`` column holds each cell's weighted token count."""

    def __init__(self, cells: DataFrame) -> None:
        materialized, size_bytes = materialize_with_size(cells)
        self._in_one_task = size_bytes <= ONE_TASK_BYTES
        self._stored = materialized.coalesce(1) if self._in_one_task else materialized

    def rake(self, targets: Mapping, tolerance: float, max_sweeps: int) -> DataFrame:
        cells = self._stored.withColumn("mass", F.col("tokens").cast("double"))
        for key, target in targets.items():
            cells = self._with_margin(cells, key).withColumn(
                f"goal_{key}", self._goal(key, target)
            )

        sweeps_per_job = min(max_sweeps, _SWEEPS_PER_JOB)
        for _ in range(0, max_sweeps, sweeps_per_job):
            for _ in range(sweeps_per_job):
                cells = self._sweep(cells, list(targets))
            cells = written(cells).coalesce(1) if self._in_one_task else written(cells)
            error = cells.agg(F.max("error")).first()[0] or 0.0
            if error <= tolerance:
                break
        else:
            log.warning("A share still misses its target by %.2g of it", error)
        weight = F.coalesce(F.try_divide("mass", "tokens"), F.lit(0.0))
        # Round so that floating-point summation order does not affect which rows are sampled.
        return cells.select("cell", "n", F.round(weight, 9).alias("weight"))

    def _sweep(self, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Scale ``mass`` to each dimension's targets in turn; ``error`` is the max relative change."""
        error = F.lit(0.0)
        for key in keys:
            factor = F.coalesce(F.try_divide(f"goal_{key}", "margin"), F.lit(1.0))
            cells = self._with_margin(cells, key).withColumns(
                {
                    "mass": F.col("mass") * factor,
                    "error": F.greatest(error, F.abs(factor - 1)),
                }
            )
            error = F.col("error")
        return cells

    def _with_margin(self, cells: DataFrame, key: str) -> DataFrame:
        """Add ``margin``, the total mass of all cells with the same value in dimension ``key``."""
        value = F.col("cell")[key]
        if self._in_one_task:
            return cells.withColumn(
                "margin", F.sum("mass").over(Window.partitionBy(value))
            )
        cells = written(cells.drop("margin")).withColumn(
            "value", F.struct(value.alias("value"))
        )
        margins = cells.groupBy("value").agg(
            F.count("*").alias("n"), F.sum("mass").alias("margin")
        )
        joined = join_group_totals(
            cells.withColumnRenamed("n", "rows"), margins, "value", "cell"
        )
        return joined.drop("value", "n").withColumnRenamed("rows", "n")

    def _goal(self, key: str, target: Mapping[str | None, float] | float) -> Column:
        """Return a dimension value's target token count, given its current count in ``margin``."""

        def target_share(value: Column) -> Column:
            if not isinstance(target, Mapping):
                return F.when(
                    F.col("margin") > 0, F.pow("margin", float(target))
                ).otherwise(0.0)
            if any(share < 0 for share in target.values()):
                raise ValueError("A target share cannot be negative")
            cases = [
                F.when(value.eqNullSafe(name), float(target[name])) for name in target
            ]
            return F.when(
                F.col("margin") > 0, F.coalesce(*cases, F.lit(0.0))
            ).otherwise(0.0)

        value = F.col("cell")[key]
        margins = self._stored.groupBy(value.alias("value")).agg(
            F.sum("tokens").alias("margin")
        )
        total_tokens, total_share = margins.agg(
            F.sum("margin"), F.sum(target_share(F.col("value")))
        ).first()
        return target_share(value) * (
            total_tokens / total_share if total_share else 0.0
        )
