"""Spark execution helpers: parallel job submission, retries, caching and checkpointing."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landfall.errors import LandfallError
from landfall.storage import create_workspace, scratch_folder, shared_folder

PARALLEL_JOBS_SETTING = "spark.landfall.parallelJobs"
DEFAULT_PARALLEL_JOBS = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger(__name__)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Submit independent Spark jobs concurrently so small jobs do not leave the cluster idle."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    max_workers = int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order."""
    return run_in_parallel(spark, *(partial(job, item) for item in items))


def with_retries(step: Callable[[], Result], retries: int) -> Result:
    """Run ``step``, retrying failures up to ``retries`` times. ``LandfallError`` is not retried."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except LandfallError:
            raise
        except Exception:
            log.warning("Attempt %d of %d failed", attempt, retries + 1, exc_info=True)
    return step()


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, resetting the planner's size estimate.

    Use this instead of :func:`checkpoint_to_storage` in loops. A checkpoint retains the estimate
    and every join multiplies it, so after a dozen iterations it has millions of digits and
    planning takes minutes.
    """
    return _stored(df, create_workspace(df.sparkSession, "intermediate"))


@contextmanager
def written_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` like :func:`written`, in a temporary directory that is deleted on exit."""
    with scratch_folder(df.sparkSession, "intermediate") as temp_dir:
        yield _stored(df, temp_dir)


def materialize_in_passes(
    build_pass: Callable[[int], DataFrame], n_passes: int
) -> DataFrame:
    """Append ``build_pass(0)``, ``build_pass(1)``, etc. to one table. The first pass always runs.

    Shuffle files are cleaned up between passes to limit peak disk usage.
    """
    first_df = build_pass(0)
    output_dir = create_workspace(first_df.sparkSession, "intermediate")
    with short_lived_shuffles(first_df.sparkSession):
        materialized_df = _stored(first_df, output_dir)
        for pass_index in range(1, n_passes):
            materialized_df = _stored(build_pass(pass_index), output_dir)
    return materialized_df


def _stored(df: DataFrame, output_dir: str) -> DataFrame:
    df.write.mode("append").parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A chain of :func:`written` steps then only needs enough shuffle space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # With concurrent callers, only the thread that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Lost blocks are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for CPU-heavy work.

    A single split of compressed JSON can be expensive to parse. Scans that already use at least
    half of the cores are returned unchanged, which avoids shuffling large inputs.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores, unique_key)
