"""Shared streaming helpers for checkpointing and running with the available-now trigger."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from landfall.storage import Storage

_PROGRESS = "_progress"


def each_batch(
    stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handle`` for each micro-batch. The last batch may be replayed after a restart.

    The checkpoint is stored inside the output ``folder``, so the two share a lifecycle.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/{_PROGRESS}")
    return writer.foreachBatch(handle)


def get_unique_batch_name(spark: SparkSession, folder: str, batch_id: int) -> str:
    """Return a batch name that is stable across replays and unique across streams."""
    metadata = json.loads(Storage(spark).read_text(f"{folder}/{_PROGRESS}/metadata"))
    return f"{metadata['id']}-{batch_id}"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
