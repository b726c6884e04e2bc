"""API latency and failure models for tuning timeouts and schedules, each fit by one aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import checkpoint_to_storage
from landfall.functions.paths import table_name_from_path
from landfall.functions.statuses import is_transient_failure, is_success
from landfall.operators.joins import prepare_lookup
from landfall.sinks.versioned import VersionedTable, overwrite_versioned_table

MIN_SAMPLES_FOR_FIT = 3
# Smoothing pseudo-count: a (table, hour) pair needs more attempts than this to outweigh its prior.
PRIOR_WEIGHT = 20

_FEATURES = ["table_name", "hour"]


def fit_fetch_time_model(responses: DataFrame) -> DataFrame:
    """Fit a per-table linear regression of response time on payload size in kilobytes."""
    elapsed_ms = F.col("elapsed_ms")
    size_kb = F.octet_length("body") / 1000
    sample_count = F.count("*")
    slope = F.regr_slope(elapsed_ms, size_kb)
    squared_error = F.regr_syy(elapsed_ms, size_kb) - slope * F.regr_sxy(
        elapsed_ms, size_kb
    )
    regression_stats = {
        "base_ms": F.regr_intercept(elapsed_ms, size_kb),
        "ms_per_kb": slope,
        "rmse_ms": F.sqrt(F.greatest(squared_error, F.lit(0.0)) / sample_count),
    }
    can_fit = (sample_count >= MIN_SAMPLES_FOR_FIT) & (F.min(size_kb) < F.max(size_kb))
    return (
        responses.filter(
            is_success() & elapsed_ms.isNotNull() & F.col("body").isNotNull()
        )
        .groupBy(table_name_from_path().alias("table_name"))
        .agg(
            sample_count.alias("samples"),
            *(
                F.when(can_fit, value).alias(name)
                for name, value in regression_stats.items()
            ),
        )
    )


def label_attempts(responses: DataFrame) -> DataFrame:
    """Label each attempt with ``table_name``, UTC ``hour``, ``failed`` and ``is_training``.

    The latest run date is held out, unless it is the only one.
    """
    first_date, last_date = responses.agg(F.min("run_date"), F.max("run_date")).first()
    is_training = (
        F.lit(True) if first_date == last_date else F.col("run_date") < F.lit(last_date)
    )
    return responses.select(
        "response_id",
        table_name_from_path().alias("table_name"),
        F.hour("fetched_at").alias("hour"),
        is_training.alias("is_training"),
        is_transient_failure().alias("failed"),
    )


def count_failures(attempts: DataFrame) -> DataFrame:
    """Count attempts and failures per table, hour and split: the model's sufficient statistics."""
    grouped = attempts.groupBy(*_FEATURES, "is_training")
    return checkpoint_to_storage(
        grouped.agg(
            F.count("*").alias("attempts"), F.count_if("failed").alias("failures")
        )
    )


@dataclass(frozen=True)
class FailureRiskModel:
    """Model of an attempt's transient failure probability, by table and hour.

    ``risks`` has one row per ``table_name`` and ``hour`` seen in training, plus fallback rows in
    which either or both are null. Each pair's failure rate is shrunk towards the per-table or
    per-hour rate, whichever fits the training data better, so it never fits worse than either.
    """

    risks: DataFrame

    @classmethod
    def fit(
        cls, counts: DataFrame, prior_weight: float = PRIOR_WEIGHT
    ) -> FailureRiskModel:
        failure_rates = counts.cube(*_FEATURES).agg(
            F.sum("attempts").alias("attempts"),
            (F.sum("failures") / F.sum("attempts")).alias("share"),
        )
        is_all_tables = F.col("table_name").isNull()
        is_all_hours = F.col("hour").isNull()
        weight = F.col("attempts")
        failure_rate = F.col("share")

        def sum_squared_errors(level_filter: Column) -> Column:
            return F.sum(
                F.when(level_filter, weight * failure_rate * (1 - failure_rate))
            )

        is_table_level = is_all_hours & ~is_all_tables
        is_hour_level = is_all_tables & ~is_all_hours
        tables_fit_better = failure_rates.agg(
            sum_squared_errors(is_table_level) < sum_squared_errors(is_hour_level)
        ).first()[0]
        prior_feature, prior_filter = (
            ("table_name", is_table_level)
            if tables_fit_better
            else ("hour", is_hour_level)
        )
        priors = failure_rates.filter(prior_filter).select(
            prior_feature, failure_rate.alias("prior")
        )
        prior = F.coalesce("prior", failure_rate)
        risk = (weight * failure_rate + prior_weight * prior) / (weight + prior_weight)
        rates_with_priors = failure_rates.join(priors, prior_feature, "left")
        return cls(rates_with_priors.select(*_FEATURES, risk.alias("risk")))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FailureRiskModel:
        return cls(VersionedTable(spark, model_dir).read())

    def save(self, model_dir: str) -> FailureRiskModel:
        """Save the model and return a copy backed by the saved table."""
        return FailureRiskModel(overwrite_versioned_table(self.risks, model_dir))

    def score(self, attempts: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Add ``risk`` to attempts with a single join against their distinct (table, hour) pairs.

        Pass the attempts' :func:`count_failures` output to avoid the scan that finds those pairs.
        """
        pairs = (attempts if counts is None else counts).select(_FEATURES).distinct()
        return attempts.join(prepare_lookup(self.score_pairs(pairs)), _FEATURES)

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add ``risk``. Unseen pairs fall back to the per-hour, per-table, then global risk."""

        def get_risks_by(*features: str) -> DataFrame:
            table_filter, hour_filter = (
                F.col(name).isNotNull() == (name in features) for name in _FEATURES
            )
            return self.risks.filter(table_filter & hour_filter).select(
                *features, F.col("risk").alias("fallback")
            )

        scored = pairs.withColumn("risk", F.lit(None).cast("double"))
        for join_keys in (_FEATURES, ["hour"], ["table_name"]):
            scored = scored.join(get_risks_by(*join_keys), join_keys, "left")
            scored = scored.withColumn("risk", F.coalesce("risk", "fallback")).drop(
                "fallback"
            )
        return scored.select(
            *pairs.columns, F.coalesce("risk", get_risks_by().scalar()).alias("risk")
        )


def evaluate_risk_model(model: FailureRiskModel, counts: DataFrame) -> DataFrame:
    """Compute the model's mean squared error on the training and holdout sets."""
    attempts = F.col("attempts")
    failures = F.col("failures")
    risk = F.col("risk")
    squared_error = failures * (1 - risk) ** 2 + (attempts - failures) * risk**2
    return (
        model.score_pairs(counts)
        .groupBy("is_training")
        .agg(
            F.sum(attempts).alias("attempts"),
            (F.sum(failures) / F.sum(attempts)).alias("failure_share"),
            (F.sum(squared_error) / F.sum(attempts)).alias("mean_squared_error"),
        )
    )
