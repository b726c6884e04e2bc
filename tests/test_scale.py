"""Tests for cluster-scale behavior: query plans, skew, shared storage and large-data code paths."""

import random
import re
from collections import Counter
from datetime import datetime
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

import landfall
from landfall import storage
from landfall.operators import components, joins, sequences
from landfall.operators.history import get_latest_daily_rows
from landfall.operators.records import RecordLayout, parse_and_validate_records
from landfall.operators.snapshot import build_bronze_snapshot
from landfall.plans.compaction import compact_landing
from landfall.plans.harmonise import harmonise_landing
from landfall.queries import sql
from landfall.queries.catalog import QUERIES
from landfall.session import create_small_df
from tests.comparison import assert_matches_sql
from tests.helpers import DAY, payloads, get_executed_plan, rows

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure(NO_BROADCAST_OR_COALESCE_CONF)


def test_snapshot_shuffles_once_after_partial_aggregation(spark):
    plan = get_executed_plan(
        build_bronze_snapshot(spark.range(0, 9, 1, 3).select(F.col("id") % 2), DAY)
    )
    operators = re.findall("HashAggregate|Exchange", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize("name", ["flatten_structs", "landing_keys"])
def test_projections_avoid_shuffles_and_python_udfs(spark, awkward_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(QUERIES[name](spark, awkward_dir))
    )


def test_payload_with_declared_schema_is_parsed_once_in_jvm(spark):
    source_df = payloads(spark, "{}").repartition(2)
    validated_df = parse_and_validate_records(
        source_df, RecordLayout.declared("wanted bigint")
    )
    plan = get_executed_plan(validated_df.filter("verdict = 'ok'").select("record.*"))
    assert plan.count("StructField(wanted") == 1
    assert "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    flatten_plan = get_executed_plan(QUERIES["flatten_json_fields"](spark, awkward_dir))
    assert "LessThan(status,400)" in flatten_plan
    assert flatten_plan.count("ArrowEvalPython") == 1
    assert "body" not in get_executed_plan(QUERIES["api_outages"](spark, awkward_dir))
    assert "aliases" not in get_executed_plan(
        QUERIES["territory_rollup"](spark, awkward_dir)
    )


def test_conflict_detection_uses_single_scan_without_join(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["conflicting_versions"](spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_attempts_per_request_are_limited_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["fetch_responses"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 4, Partial", plan)


def test_skewed_key_is_partially_aggregated_before_shuffle(spark):
    landed_df = spark.range(0, 90_000, 1, 4).select(
        F.col("id").alias("row_id"),
        F.lit(DAY).alias("landing_date"),
        F.lit(datetime(2024, 1, 5)).alias("landed_at"),
        F.lit(7).alias("key"),
        F.col("id").alias("value"),
    )
    latest_df = get_latest_daily_rows(landed_df, "key")
    assert "partial_max_by" in get_executed_plan(latest_df)
    assert rows(latest_df) == [(DAY, 7, 89_999)]


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    facts_df = spark.range(1000)
    assert "BroadcastHashJoin" in get_executed_plan(
        facts_df.join(joins.prepare_lookup(spark.range(100)), "id")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    assert "SortMergeJoin" in get_executed_plan(
        facts_df.join(joins.prepare_lookup(spark.range(100)), "id")
    )


def test_aqe_skew_join_applies_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 6).withColumn(
        "key", F.greatest("id", F.lit(58_000))
    )
    joined_df = facts_df.join(
        joins.prepare_lookup(facts_df.groupBy("key").count()), "key", "left"
    )
    assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_salted_join_distributes_skewed_key_and_preserves_rows(
    spark, configure, monkeypatch
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    id_col = F.col("id")
    facts_df = spark.range(9000).withColumn(
        "key", F.when(id_col < 6000, 0).otherwise(id_col)
    )
    dimension_df = spark.range(7000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )

    joined_df = joins.salted_left_join(facts_df, dimension_df, "key", "id")
    assert rows(joined_df) == rows(facts_df.join(dimension_df, "key", "left"))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 2000


@pytest.mark.parametrize(
    "name", ["municipalities_with_states", "conflicting_versions", "unchanged_payloads"]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), sql.load_statements()[name], awkward_dir
    )


def test_tracks_changes_for_skewed_keys_across_range_boundaries(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sequences, "RANGE_SIZE_LOG2", 4)
    rng = random.Random(1)
    events = [("a", step, "same") for step in range(400)]
    events += [("b", step, str(step // 130 % 2)) for step in range(500)]
    events += [("c", step, rng.choice(["x", "y", None])) for step in range(300)]
    expected = []
    for key, sequence in groupby(events, lambda event: event[0]):
        prev_step = changed_at = prev_value = None
        for _, step, value in sequence:
            changed_at = (
                step if prev_step is None or value != prev_value else changed_at
            )
            expected.append((key, step, changed_at == step, prev_step, changed_at))
            prev_step, prev_value = step, value

    rng.shuffle(events)
    events_df = create_small_df(spark, events, "key string, step int, value string")
    tracked_df = sequences.track_changes(events_df, "key", ["step"], "value")
    actual_df = tracked_df.select(
        "key", "step", "changed", "previous.step", "changed_at.step"
    )
    assert sorted(rows(actual_df)) == expected


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(2)
    nodes = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), 3998)]
    rng.shuffle(nodes)
    chain, (hub, *spokes) = nodes[:3000], nodes[3000:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes),
        (10**7, 10**7),
    ]
    monkeypatch.setattr(components, "BYTES_PER_CONTRACTION", 1000)
    iterations = []
    large_star = components._large_star
    monkeypatch.setattr(
        components, "_large_star", lambda df: iterations.append(1) or large_star(df)
    )

    edges_df = create_small_df(spark, edges * 2, "a bigint, b bigint").repartition(
        8, "a"
    )
    components_df = components.connected_components(edges_df)
    expected_components = (sorted(chain), sorted([hub, *spokes]))
    assert sorted(rows(components_df)) == sorted(
        (node, root) for root, *rest in expected_components for node in rest
    )
    assert 1 <= len(iterations) <= 12
    assert (
        int(
            str(
                components_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 10**7
    )


def test_jobs_run_on_non_local_hadoop_filesystem(spark, tmp_path, monkeypatch):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = "viewfs://remote/data"
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./data", tmp_path.as_uri())
    monkeypatch.setattr(storage, "shared_folder", lambda spark: f"{root}/shared")
    remote_lake = landfall.Lake.under(root, prefix="remote")
    landfall.ingest(payloads(spark, {"id": 1}, "[]"), remote_lake).raise_failures()
    assert rows(landfall.promote(spark, remote_lake, "things", DAY)) == [(1, DAY)]
    compacted_zone, harmonised_zone = (
        landfall.LandingZone(f"{root}/{name}") for name in ("few", "uniform")
    )
    compact_landing(spark, remote_lake.zone, compacted_zone, "things")
    assert rows(
        harmonise_landing(spark, compacted_zone, harmonised_zone, "things")
    ) == [(DAY, 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(landfall.LandfallError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
