"""Register and manage the lake's tables in the session catalog.

Each table is exposed as a view over an external Parquet table in ``NAMESPACE_versions``. Altering
the view is the only step visible to readers, so an interrupted replacement leaves either the old
or the new table. The catalog does not manage any files, and every table definition is also
persisted to storage so that a later session can restore it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.errors import LandfallError
from landfall.lake import Lake
from landfall.operators.snapshot import INGESTION_DATE
from landfall.operators.unify import (
    infer_common_schema,
    conform_to_schema,
    get_stored_types,
    union_with_schema,
)
from landfall.sinks.versioned import Version, VersionedTable
from landfall.storage import Storage

RAW, BRONZE, HISTORY = "raw", "bronze", "history"


@dataclass(frozen=True)
class TableDefinition:
    """Metadata required to register one layer of a table in the catalog."""

    layer: str
    table: str
    name: str
    folder: str
    schema_json: str
    day_folders: dict[str, str] | None = None
    """Location of each ``ingestion_date`` partition, if the table is partitioned."""
    serving_date: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json)).toNullable()


def ensure_namespaces(spark: SparkSession, lake: Lake) -> None:
    """Create the raw and bronze namespaces if they do not exist."""
    for namespace in (lake.raw_namespace, lake.bronze_namespace):
        _ensure_namespace(spark, lake.warehouse, namespace)


def set_raw_table_location(
    spark: SparkSession,
    lake: Lake,
    table: str,
    folder: str,
    schema: StructType,
    day: date,
) -> DataFrame:
    """Point the raw table at ``folder`` without copying any files, and return the table."""
    name = lake.raw_table(table)
    folder = Storage(spark).qualified(folder)
    definition = TableDefinition(
        RAW, table, name, folder, schema.json(), serving_date=str(day)
    )
    return _publish_definition(spark, lake, definition)


def replace_snapshot(snapshot: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Replace the entire bronze table with a date-stamped snapshot, and return the table.

    Rows are written to a new folder and the catalog is updated only after the write completes, so
    the old table stays readable during the write and if the write fails.
    """
    spark = snapshot.sparkSession
    name = lake.bronze_table(table)
    version = VersionedTable(spark, lake.folder(BRONZE, table)).replace(
        snapshot, [INGESTION_DATE]
    )
    folder = Storage(spark).qualified(version.folder)
    partitions = day_folders(spark, version)
    schema = snapshot.schema.json()
    latest_date = max(partitions, default=None)
    return _publish_definition(
        spark,
        lake,
        TableDefinition(BRONZE, table, name, folder, schema, partitions, latest_date),
    )


def read_snapshot(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Read the bronze table directly from storage, for sessions that do not share the catalog."""
    return VersionedTable(spark, lake.folder(BRONZE, table)).read()


def replace_history_days(
    snapshots: DataFrame, lake: Lake, table: str, days: Sequence[date]
) -> DataFrame:
    """Replace the given date partitions of the history table with ``snapshots``; return the table.

    The schema is the union of all partitions' columns, with types widened losslessly. Other
    partitions are left in place, unless an existing column must be widened; then all are rewritten.
    """
    spark = snapshots.sparkSession
    replaced_days = set(map(str, days))
    existing = _load_definition(spark, lake, HISTORY, table)
    partitions = {
        d: f
        for d, f in (existing.day_folders if existing else {}).items()
        if d not in replaced_days
    }
    if partitions:
        existing_dfs = _scan_days(spark, existing.schema, partitions)
        schema = infer_common_schema([*existing_dfs, snapshots])
        if all(
            fields == [schema[name]]
            for name, fields in get_stored_types(existing_dfs).items()
        ):
            snapshots = conform_to_schema(snapshots, schema)
        else:
            snapshots = union_with_schema([*existing_dfs, snapshots], schema)
            partitions = {}
    history_table = VersionedTable(
        spark, Storage(spark).qualified(lake.folder(HISTORY, table))
    )
    partitions |= day_folders(spark, history_table.add(snapshots, [INGESTION_DATE]))
    name, schema = lake.history_table(table), snapshots.schema.json()
    definition = TableDefinition(
        HISTORY, table, name, history_table.folder, schema, partitions
    )
    return _publish_definition(spark, lake, definition)


def restore_catalog(spark: SparkSession, root: str) -> list[TableDefinition]:
    """Register every table from its last published definition, and return the definitions.

    ``root`` is a warehouse folder or a lake root. Only definitions are read, and a definition is
    persisted only after its data is fully written. This operation is idempotent.
    """
    warehouse = Lake.under(root).warehouse
    if not Storage(spark).exists(warehouse):
        warehouse = root.rstrip("/")
    definitions = load_table_definitions(spark, warehouse)
    for definition in definitions:
        _register_table(spark, warehouse, definition)
    return definitions


def load_table_definitions(
    spark: SparkSession, warehouse: str
) -> list[TableDefinition]:
    """Load the latest definition for every system, table and layer."""
    storage = Storage(spark)
    definitions = (
        _latest(storage, folder)
        for folder in storage.glob(f"{warehouse}/catalog/*/*/*")
    )
    return [definition for definition in definitions if definition]


def day_folders(spark: SparkSession, version: Version) -> dict[str, str]:
    """Map each ``ingestion_date`` in a version to its partition folder."""
    folders = Storage(spark).glob(f"{version.folder}/{INGESTION_DATE}=*")
    return {folder.rpartition("=")[2]: folder for folder in folders}


def _publish_definition(
    spark: SparkSession, lake: Lake, definition: TableDefinition
) -> DataFrame:
    """Register the table, persist its definition and return the table.

    The definition is written last, so a version the catalog still uses is never marked superseded.
    """
    _register_table(spark, lake.warehouse, definition)
    storage = Storage(spark)
    folder = _get_definition_folder(lake, definition.layer, definition.table)
    next_version = (
        int(max(storage.data_files(folder), default="0").removesuffix(".json")) + 1
    )
    storage.write_text(
        f"{folder}/{next_version:010d}.json", json.dumps(asdict(definition))
    )
    return spark.table(definition.name)


def _get_definition_folder(lake: Lake, layer: str, table: str) -> str:
    return f"{lake.folder('catalog', table)}/{layer}"


def _load_definition(
    spark: SparkSession, lake: Lake, layer: str, table: str
) -> TableDefinition | None:
    return _latest(Storage(spark), _get_definition_folder(lake, layer, table))


def _latest(storage: Storage, folder: str) -> TableDefinition | None:
    latest_file = max(storage.data_files(folder), default=None)
    return latest_file and TableDefinition(
        **json.loads(storage.read_text(f"{folder}/{latest_file}"))
    )


def _register_table(
    spark: SparkSession, warehouse: str, definition: TableDefinition
) -> None:
    name, (namespace, _, unqualified_name) = (
        definition.name,
        definition.name.rpartition("."),
    )
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type not in (None, "VIEW", "EXTERNAL"):
        raise LandfallError(
            f"{name} is not an external table; replacing it could lose its data"
        )
    versions_namespace = f"{namespace}_versions"
    base_name = unqualified_name.strip("`")
    for required_namespace in (namespace, versions_namespace):
        _ensure_namespace(spark, warehouse, required_namespace)
    cleanup_candidates = (
        spark.sql(f"SHOW TABLES IN {versions_namespace} LIKE '{base_name}_*'").collect()
        if table_type
        else []
    )

    backing_table = f"{versions_namespace}.`{base_name}_{uuid.uuid4().hex}`"
    partition_clause = (
        "" if definition.day_folders is None else f"PARTITIONED BY ({INGESTION_DATE})"
    )
    spark.sql(
        f"CREATE TABLE {backing_table} ({definition.schema.toDDL()}) "
        f"USING parquet {partition_clause} LOCATION ?",
        args=[definition.folder],
    )
    if definition.day_folders:
        _add_day_partitions(spark, backing_table, definition.day_folders)
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {name} AS SELECT * FROM {backing_table}"
    )
    for row in cleanup_candidates:
        if row.tableName.rpartition("_")[0] == base_name:
            spark.sql(f"DROP TABLE {versions_namespace}.`{row.tableName}`")


def _ensure_namespace(spark: SparkSession, warehouse: str, namespace: str) -> None:
    if not spark.catalog.databaseExists(namespace):
        folder = Storage(spark).qualified(f"{warehouse}/namespaces/{namespace}")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION ?", args=[folder]
        )


def _add_day_partitions(
    spark: SparkSession, table_name: str, partitions: dict[str, str]
) -> None:
    clauses, params = [], {}
    for index, (day, folder) in enumerate(partitions.items()):
        clauses.append(
            f"PARTITION ({INGESTION_DATE} = :day{index}) LOCATION :folder{index}"
        )
        params |= {f"day{index}": day, f"folder{index}": folder}
    spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(clauses)}", args=params)


def _scan_days(
    spark: SparkSession, schema: StructType, partitions: dict[str, str]
) -> list[DataFrame]:
    """Read the given date partitions, returning one DataFrame per table version."""
    return [
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(
            *(
                folder
                for folder in partitions.values()
                if folder.startswith(f"{base_path}/")
            )
        )
        for base_path in sorted(
            {folder.rpartition("/")[0] for folder in partitions.values()}
        )
    ]
