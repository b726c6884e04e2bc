"""Batched lookup of many keys per document without creating a Spark row per key.

Documents are shuffled once into blocks of bounded size. Each block sorts its distinct keys and
packs them into one row per shard, called a *cell*. A shard returns one response per cell entry, in
order. This limits skew, as even a hot key reaches its shard only once per block, and responses are
matched by position, so entries need no routing metadata. Block assignment depends only on the
rows, so any lost task can be recomputed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from landfall.llm.arrays import SLICE_BYTES, lengths_to_offsets, raw_bytes, find_runs
from landfall.llm.frames import select_id_and_text
from landfall.llm.packing import compress, decompress

BLOCK_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 64


class Blocks:
    """A corpus's ``doc_id`` and ``text``, hash-partitioned into blocks, with an equal shard count."""

    def __init__(self, docs: DataFrame) -> None:
        self._texts = select_id_and_text(docs)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        self.size = size = self._texts.agg(F.sum(row_bytes)).first()[0] or 1
        cores = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(size / BLOCK_BYTES), min(cores, math.ceil(size / SLICE_BYTES))
        )

    def block_of(self, doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(self.count))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the rows of each block, sorted by id."""
        return self._grouped().applyInArrow(lambda docs: func(_sort_docs(docs)), schema)

    def apply_with(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`apply`, but ``func`` also receives ``rows``, cogrouped on ``block``."""
        cogrouped = self._grouped().cogroup(rows.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, other: func(_sort_docs(docs), other), schema
        )

    def _grouped(self) -> GroupedData:
        """Group texts by block, with the same plan on every call so that Spark reuses the shuffle."""
        block = self.block_of(F.coalesce("doc_id", F.xxhash64("text")))
        return self._texts.withColumn("block", block).groupBy("block")


def cell_schema(*columns: str) -> str:
    return ", ".join(
        ["block bigint, shard bigint, size bigint", *(f"{c} binary" for c in columns)]
    )


def to_cells(
    docs: pa.Table, keys: np.ndarray, n_shards: int, **columns: np.ndarray
) -> pa.Table:
    """Build the cells of block ``docs``. Entries must be sorted by their 64-bit hash ``keys``."""
    shards = _shard_ids(keys, n_shards)
    starts, sizes = find_runs(shards)
    block = np.full(len(starts), docs["block"][0].as_py())
    return build_response_cells(
        pa.table({"block": block, "shard": shards[starts], "size": sizes}), **columns
    )


def short_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Truncate keys as compressed cells do: the shard id followed by the 32-bit shard-local key."""
    return _shard_ids(keys, n_shards) << 32 | _shard_local_keys(keys, n_shards)


def in_pass(keys: np.ndarray, n_shards: int, number: int, n_passes: int) -> np.ndarray:
    """Return a mask of the keys sent in pass ``number``. Each shard belongs to exactly one pass."""
    shard_bounds = (
        n_shards * pass_index // n_passes for pass_index in (number, number + 1)
    )
    start, end = (
        ((shard << 32) + n_shards - 1) // n_shards << 32 for shard in shard_bounds
    )
    return (start <= keys) & (keys <= end - 1)


def to_compressed_cells(
    docs: pa.Table, keys: np.ndarray, n_shards: int, *columns: np.ndarray
) -> pa.Table:
    """Like :func:`to_cells`, but compress delta-encoded 32-bit keys and the columns as ``packed``."""
    cells = to_cells(docs, keys, n_shards)
    local_keys = _shard_local_keys(keys, n_shards)
    deltas = np.diff(local_keys, prepend=np.uint32(0))
    starts = lengths_to_offsets(cells["size"].to_numpy())[:-1]
    deltas[starts] = local_keys[starts]
    return with_compressed_columns(cells, deltas, *columns)


def decompress_entries(cells: pa.Table, *dtypes: type[np.integer]) -> list[np.ndarray]:
    """Decompress cells into their 32-bit keys, followed by one column for each of ``dtypes``."""
    keys, *columns = _decompress_cells(cells, np.uint32, *dtypes)
    for cell in _cell_slices(cells):
        keys[cell] = keys[cell].cumsum(dtype=np.uint32)
    return [keys, *columns]


def with_compressed_columns(cells: pa.Table, *columns: np.ndarray) -> pa.Table:
    """Compress ``columns`` (one value per entry) for each cell and append them as ``packed``."""
    packed = [
        compress(*(column[cell] for column in columns)) for cell in _cell_slices(cells)
    ]
    return cells.append_column("packed", pa.array(packed, pa.binary()))


def decompress_responses(
    cells: pa.Table, *dtypes: type[np.integer]
) -> list[np.ndarray]:
    """Like :func:`answers`, but for columns written by :func:`with_compressed_columns`."""
    return _decompress_cells(cells.sort_by("shard"), *dtypes)


def build_response_cells(cells: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Replace the cells' payload with ``columns``, each with one value or row of values per entry."""
    responses = cells.select(["block", "shard", "size"])
    entry_offsets = lengths_to_offsets(cells["size"].to_numpy())
    for name, values in columns.items():
        offsets = entry_offsets * values.itemsize * math.prod(values.shape[1:])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(values).ravel()),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), cells.num_rows, buffers)
        responses = responses.append_column(name, packed.cast(pa.binary()))
    return responses


def read_entries(cells: pa.Table, column: str, dtype: type[np.generic]) -> np.ndarray:
    """Read one binary column of the cells as a flat array of ``dtype``."""
    return raw_bytes(cells[column])[0].view(dtype)


def answers(cells: pa.Table, column: str, dtype: type[np.generic]) -> np.ndarray:
    """Read one column of a block's responses, in the order the block sent its entries."""
    return read_entries(cells.select(["shard", column]).sort_by("shard"), column, dtype)


def drop_null_ids(docs: pa.Table) -> pa.Table:
    """Drop a block's rows with a null ``doc_id``. Assumes nulls are sorted last."""
    return docs.slice(0, docs.num_rows - docs["doc_id"].null_count)


def _cell_slices(cells: pa.Table) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(cells["size"].to_numpy()).tolist())
    ]


def _decompress_cells(cells: pa.Table, *dtypes: type[np.integer]) -> list[np.ndarray]:
    columns = [np.empty(cells["size"].to_numpy().sum(), dtype) for dtype in dtypes]
    for cell, packed in zip(_cell_slices(cells), cells["packed"], strict=True):
        for column, values in zip(
            columns, decompress(packed.as_py(), *dtypes), strict=True
        ):
            column[cell] = values
    return columns


def _shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def _shard_local_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the top 32 bits that vary within a shard, so that sorted keys have small deltas."""
    return (keys >> 32 - (n_shards - 1).bit_length()).astype(np.uint32)


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
