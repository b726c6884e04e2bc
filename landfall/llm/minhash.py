"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets several *half keys* of three minhashes each, and every pair of half keys is the
key of one hash table. 72 minhashes thus cover 276 tables, where standard banding would need 1,656.

Candidates are verified against their full shingle sets without materializing candidate pairs:

1. Deduplicate identical sets into one node, and drop half keys that are unique to a node.
2. Compare each node within a size-bounded tile around its *anchor*, the best-connected node that
   it shares a bucket with. This connects a cluster of near duplicates in linear time.
3. Prune a node from large buckets if the other components in those buckets together contain too few
   of its shingles to form an edge. This handles many variants of one template in linear time.
4. Recheck only the buckets that still span multiple components, comparing their tiles pairwise so
   that no candidate edge is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    raw_bytes,
    slice_batches,
    sorted_distinct,
)
from landfall.llm.frames import (
    select_id_and_text,
    join_group_totals,
    pack_extra_columns,
    unpack_extra_columns,
)
from landfall.llm.words import LOWER_CASE, hash_ngrams, split_words
from landfall.operators.components import connected_components
from landfall.operators.joins import prepare_lookup

TILE_SHINGLES = 1_000_000
# Buckets with more tiles than this are pruned by shingle overlap before pairwise tile comparison.
CROWDED_TILES = 32
# Per-node overhead added to the shingle count when sizing tiles; bounds the nodes per tile.
_NODE_WEIGHT = 250
_MINHASHES_PER_HALF_KEY = 3
_SHINGLE_BATCH_SIZE = 2048


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts
    as one shingle. There are no false positives; a match at the threshold is missed with a
    probability of at most ``miss_rate``, and a closer match far less often.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that id is its own). Null texts and texts
    without words never match. Rows with a null id never match either and are kept. Rows with the
    same id share their matches.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "Need shingle_words >= 1, 0 < min_percent <= 100 and 0 < miss_rate < 1"
        )
    scheme = _MinHashScheme(
        shingle_words, min_percent, required_half_keys(min_percent / 100, miss_rate)
    )
    texts = select_id_and_text(docs)
    sketches = written(texts.mapInArrow(scheme.sketch, _MinHashScheme.SKETCH))
    distinct_sets = written(
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("node"),
            (F.max("n_shingles") + _NODE_WEIGHT).alias("weight"),
            F.first("halves").alias("halves"),
        )
    )
    duplicate_groups = distinct_sets.filter(F.col("n") > 1).select(
        "digest", "n", "node"
    )
    exact_edges = join_group_totals(
        sketches, duplicate_groups, "digest", "doc_id"
    ).select("doc_id", "node")
    roots = connected_components(
        _find_verified_edges(distinct_sets, texts, scheme).union(exact_edges)
    )
    component = F.coalesce("root", "doc_id")
    return sketches.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated to one. That step shuffles only the rows with
    duplicate ids, after map-side aggregation.
    """
    dedup_status = (
        find_near_duplicates(docs, **options)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
    )
    affected_ids = prepare_lookup(
        dedup_status.filter(~F.col("kept") | (F.col("n") > 1)).drop("n")
    )
    rows = pack_extra_columns(docs)
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    result = rows.join(affected_ids, same_id, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        first_extras = F.min_by("others", F.to_json("others")).alias("others")
        deduplicated = (
            rows.join(duplicate_ids, same_id, "semi")
            .groupBy("doc_id", "text")
            .agg(first_extras)
        )
        result = result.unionByName(deduplicated)
    return unpack_extra_columns(result, docs, {})


def required_half_keys(similarity: float, miss_rate: float) -> int:
    """Return the fewest half keys that meet ``miss_rate`` at ``similarity`` when two must match."""
    p_match = similarity**_MINHASHES_PER_HALF_KEY
    return next(
        n
        for n in count(2)
        if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1) <= miss_rate
    )


def _find_verified_edges(
    distinct_sets: DataFrame, texts: DataFrame, scheme: _MinHashScheme
) -> DataFrame:
    """Return enough verified edges to connect all similar nodes that share an LSH bucket."""
    nodes = _assign_anchors(distinct_sets)
    candidate_ids = prepare_lookup(nodes.select(F.col("node").alias("doc_id")))
    shingles = written(
        texts.join(candidate_ids, "doc_id", "semi").mapInArrow(
            scheme.sets, _MinHashScheme.SETS
        )
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        partitioned = candidates.join(shingles, "node").repartition("meeting")
        ordered = partitioned.sortWithinPartitions("meeting", F.desc("leads"), "node")
        return written(ordered.mapInArrow(scheme.link, "node bigint, root bigint"))

    initial_edges = verify_candidates(_group_candidates_by_anchor(nodes))
    anchor_matches = initial_edges.select(
        "node", F.col("root").alias("anchor"), F.lit(1).alias("near")
    )
    labeled_nodes = (
        nodes.join(connected_components(initial_edges), "node", "left")
        .join(anchor_matches.distinct(), ["node", "anchor"], "left")
        .withColumn("component", F.coalesce("root", "node"))
    )
    # Nodes that matched their anchor get separate tiles, which need no comparison with each other.
    tiled = _assign_tiles(written(labeled_nodes), F.xxhash64("anchor", "near"))
    unresolved = _prune_large_buckets(
        _find_unresolved_buckets(tiled), tiled, shingles, scheme.min_percent
    )
    return initial_edges.union(verify_candidates(_seats_by_bucket(unresolved, tiled)))


def _assign_anchors(distinct_sets: DataFrame) -> DataFrame:
    """Return ``node``, ``weight``, shared ``halves`` and ``anchor`` for nodes sharing a bucket."""
    half_keys = distinct_sets.select(
        "node", "weight", F.explode("halves").alias("half")
    )
    shared_keys = (
        half_keys.groupBy("half").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    # The low bits break ties consistently across buckets.
    anchor_score = F.shiftleft(F.sum("n"), 20) + F.pmod(
        F.xxhash64("node"), F.lit(1 << 20)
    )
    candidates = written(
        join_group_totals(half_keys, shared_keys, "half", "node")
        .groupBy("node")
        .agg(
            F.max("weight").alias("weight"),
            F.collect_set("half").alias("halves"),
            anchor_score.alias("popularity"),
        )
        .filter(F.size("halves") > 1)
    )
    entries = _explode_lsh_buckets(candidates)
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.max_by("node", "popularity").alias("anchor"),
        F.max("popularity").alias("top"),
    )
    members = entries.select("bucket", "node")
    anchors = (
        join_group_totals(members, buckets.filter(F.col("n") > 1), "bucket", "node")
        .groupBy("node")
        .agg(F.max_by("anchor", "top").alias("anchor"))
    )
    return written(candidates.drop("popularity").join(anchors, "node"))


def _explode_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Explode each node into one row per pair of half keys, with the pair's ``bucket``."""
    first_keys = nodes.select("*", F.posexplode("halves").alias("index", "first"))
    remaining_keys = F.slice("halves", F.col("index") + 2, F.size("halves"))
    key_pairs = first_keys.withColumn("second", F.explode(remaining_keys))
    bucket = F.col("first").bitwiseXOR(F.col("second")).alias("bucket")
    return key_pairs.select(*nodes.drop("halves").columns, bucket)


def _assign_tiles(nodes: DataFrame, group: Column) -> DataFrame:
    """Add a ``tile`` column that hash-partitions each group into tiles of about ``TILE_SHINGLES``."""
    nodes = nodes.withColumn("group", group)
    n_tiles = F.ceil(F.sum("weight") / TILE_SHINGLES).alias("parts")
    large_groups = (
        nodes.groupBy("group")
        .agg(F.count("*").alias("n"), n_tiles)
        .filter(F.col("parts") > 1)
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    tiled = join_group_totals(nodes, large_groups, "group", "node", "left")
    return tiled.withColumn("tile", F.xxhash64("group", salt)).drop(
        "group", "n", "parts"
    )


def _group_candidates_by_anchor(nodes: DataFrame) -> DataFrame:
    """Build one comparison group (``meeting``) per tile, with its anchor flagged by ``leads``."""
    candidates = _assign_tiles(nodes, F.col("anchor")).select(
        "tile", "anchor", F.explode(F.array("node", "anchor")).alias("node")
    )
    return candidates.distinct().select(
        F.col("tile").alias("meeting"),
        "tile",
        "node",
        F.col("node").alias("component"),
        (F.col("node") == F.col("anchor")).alias("leads"),
    )


def _component_bounds() -> tuple[Column, Column]:
    return F.min("component").alias("low"), F.max("component").alias("high")


def _filter_cross_component(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` spans multiple components, adding the key's row count as ``n``."""
    totals = rows.groupBy(key).agg(F.count("*").alias("n"), *_component_bounds())
    shared_keys = totals.filter(F.col("low") != F.col("high")).select(key, "n")
    return join_group_totals(rows, shared_keys, key, "node")


def _group_by_tile(entries: DataFrame) -> DataFrame:
    nodes = F.collect_list("node").alias("nodes")
    return entries.groupBy("bucket", "tile").agg(*_component_bounds(), nodes)


def _find_unresolved_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``nodes`` per bucket and tile for buckets that still span multiple components."""
    entries = _explode_lsh_buckets(nodes.select("node", "component", "tile", "halves"))
    return written(_group_by_tile(_filter_cross_component(entries, "bucket")))


def _prune_large_buckets(
    present: DataFrame, nodes: DataFrame, shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Return the unresolved buckets, pruning from large ones the nodes that cannot gain an edge.

    Each endpoint of an edge shares at least ``min_percent`` of its shingles with the other, so
    pruning loses no edges.
    """
    tile_counts = present.groupBy("bucket").count()
    large_buckets = prepare_lookup(
        tile_counts.filter(F.col("count") > CROWDED_TILES).select("bucket")
    )
    if large_buckets.isEmpty():
        return present
    entries = present.join(large_buckets, "bucket").select(
        "bucket", "tile", F.explode("nodes").alias("node")
    )
    members = nodes.join(entries.select("node").distinct(), "node")
    component_lookup = prepare_lookup(members.select("node", "component").distinct())
    node_shingles = (
        shingles.drop("halves")
        .join(component_lookup, "node")
        .mapInArrow(
            _unpack_shingle_sets,
            "node bigint, component bigint, shingles array<bigint>",
        )
        .withColumn("size", F.size("shingles").cast("long"))
        .select("node", "component", "size", F.explode("shingles").alias("shingle"))
    )
    candidates = prepare_lookup(
        _filter_cross_component(node_shingles, "shingle")
        .groupBy("node", "component")
        .agg((100 * F.count("*") >= min_percent * F.min("size")).alias("hopeful"))
        .filter("hopeful")
    )
    small_buckets = present.join(large_buckets, "bucket", "left_anti")
    return written(
        small_buckets.unionByName(_group_by_tile(entries.join(candidates, "node")))
    )


def _unpack_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode binary shingle sets into arrays."""
    for batch in batches:
        packed, offsets = raw_bytes(batch["shingles"])
        shingle_sets = pa.ListArray.from_arrays(
            (offsets // 8).astype(np.int32), packed.view(np.int64)
        )
        yield batch.select(["node", "component"]).append_column(
            "shingles", shingle_sets
        )


def _seats_by_bucket(present: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a comparison group per tile or tile pair that spans multiple components in a bucket."""
    other_tiles = present.drop("nodes").toDF(
        "bucket", "other", "other_low", "other_high"
    )
    candidates = (
        present.join(other_tiles, "bucket")
        .filter(F.least("low", "other_low") != F.greatest("high", "other_high"))
        .groupBy("tile", "other")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
    )
    group_id = F.xxhash64(F.least("tile", "other"), F.greatest("tile", "other"))
    candidates = candidates.select(
        group_id.alias("meeting"), "tile", F.explode("nodes").alias("node")
    )
    return candidates.join(
        nodes.select("node", "component", F.lit(False).alias("leads")), "node"
    )


@dataclass(frozen=True)
class _MinHashScheme:
    """MinHash parameters and the ``mapInArrow`` functions that run on executors."""

    shingle_words: int
    min_percent: int
    n_halves: int

    SKETCH = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    SETS = "node bigint, shingles binary, halves binary"

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute MinHash sketches. Rows with no id or no shingles get a null digest."""
        for batch in slice_batches(batches):
            shingle_sets = self._shingle_sets(batch["text"])
            digests = [
                (
                    hashlib.sha256(shingles).digest()[:16]
                    if has_id and len(shingles)
                    else None
                )
                for shingles, has_id in zip(
                    shingle_sets, batch["doc_id"].is_valid().tolist(), strict=True
                )
            ]
            half_keys = self._half_keys(shingle_sets).view(np.int64)
            offsets = np.arange(0, half_keys.size + 1, self.n_halves, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "halves": pa.ListArray.from_arrays(offsets, half_keys.ravel()),
                }
            )

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = self._shingle_sets(batch["text"])
            columns = {
                "node": batch["doc_id"],
                "shingles": [shingles.tobytes() for shingles in shingle_sets],
                "halves": [
                    half_keys.tobytes() for half_keys in self._half_keys(shingle_sets)
                ],
            }
            yield pa.record_batch(columns).filter(
                pa.array([len(shingles) > 0 for shingles in shingle_sets])
            )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified edges of each comparison group. Input must be sorted by ``meeting``."""
        candidates = (row for batch in batches for row in batch.to_pylist())
        edges = []
        for _, group in groupby(candidates, itemgetter("meeting")):
            edges.extend(self._spanning_links(list(group)))
        node, root = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": node, "root": root})

    def _spanning_links(self, candidates: list[dict]) -> Iterator[tuple[int, int]]:
        """Verify candidates that are not yet connected and yield edges between their components."""
        components = np.array([row["component"] for row in candidates])
        tiles = np.array([row["tile"] for row in candidates])
        half_keys = np.stack(
            [np.frombuffer(row["halves"], np.uint64) for row in candidates]
        )
        sizes = np.array([len(row["shingles"]) // 8 for row in candidates])
        hashes = np.frombuffer(
            b"".join(row["shingles"] for row in candidates), np.uint64
        )
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        offsets = lengths_to_offsets(sizes)
        in_probe = np.zeros(len(unique_hashes), bool)

        tile_ids, tile_sizes = np.unique(tiles, return_counts=True)
        pending = tiles != tile_ids[tile_sizes.argmin()]
        probe_indices = np.flatnonzero(~pending)
        pending |= len(tile_ids) == 1
        for probe in probe_indices:
            pending[probe] = False
            targets = np.flatnonzero(pending & (components != components[probe]))
            max_overlap = np.minimum(sizes[targets], sizes[probe])
            targets = targets[self._similar(max_overlap, sizes[targets], sizes[probe])]
            targets = targets[(half_keys[targets] == half_keys[probe]).sum(axis=1) > 1]
            if not len(targets):
                continue
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            is_shared = in_probe[
                shingle_ids[expand_ranges(offsets[targets], sizes[targets])]
            ]
            in_probe[probe_shingles] = False
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
            )
            matched = np.unique(
                components[
                    targets[self._similar(overlap, sizes[targets], sizes[probe])]
                ]
            )
            components[np.isin(components, matched)] = components[probe]
            yield from ((component, components[probe]) for component in matched)

    def _similar(self, overlap: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (sizes + size - overlap)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, LOWER_CASE)
        size = self.shingle_words
        ngrams = hash_ngrams(words.hashes, size)
        return [
            (
                sorted_distinct(ngrams[start : start + length - size + 1])
                if length >= size
                else hash_ngrams(words.hashes[start : start + length], max(1, length))
            )
            for start, length in zip(
                words.bounds.tolist(), words.counts.tolist(), strict=False
            )
        ]

    def _half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the half keys of each shingle set.

        Shingle hashes are already random, so an odd multiplier is a sufficient permutation.
        """
        n_hashes = self.n_halves * _MINHASHES_PER_HALF_KEY
        seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        multipliers = (seeds | 1).astype(np.uint32)[:, None]
        signatures = np.full(
            (len(shingle_sets), n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                chunk = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(signature, (multipliers * chunk).min(axis=1), out=signature)
        keys = seeds[: self.n_halves]
        for part in np.split(signatures, _MINHASHES_PER_HALF_KEY, axis=1):
            keys = mix64(keys + part)
        return keys
