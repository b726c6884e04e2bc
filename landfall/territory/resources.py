"""Table names of the source's territorial resources and the schemas that consumers rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATES = "estados"
MUNICIPALITIES = "municipios"
DISTRICTS = "distritos"
INDICATORS = "indicadores"
CENSUS = "censo"

DAILY_TABLES = (STATES, MUNICIPALITIES)
DAILY_PATHS = ("localidades/estados", "localidades/municipios")

STATE_SCHEMA = (
    "id bigint, code string, Name string, Region struct<id: bigint, name: string>"
)

MUNICIPALITY_SCHEMA = """
    id bigint, Name string, population bigint, area_km2 double, aliases array<string>,
    `micro-region` struct<
        id: bigint, name: string,
        State: struct<
            id: bigint, code: string, name: string, Region: struct<id: bigint, name: string>
        >
    >,
    `Urban Area` struct<id: bigint, name: string>
"""

DISTRICT_SCHEMA = """
    id bigint, Name string, seat boolean, `postal-codes` array<string>,
    Municipality struct<id: bigint, name: string>
"""

# Expected census columns other than id, and renames for keys that yield no usable column name.
CENSUS_COLUMNS = (
    "name",
    "population",
    "budget",
    "audited",
    "registry_no",
    "registry_code",
)
CENSUS_RENAMES = {
    "%%": "percent",
    "per-capita": "per_capita",
    "ingestion_date": "source_ingestion_date",
}

# Municipality columns tracked for changes, and the schema of their source fields.
TRACKED_COLUMNS = ("name", "population", "microregion_id")
TRACKED_SCHEMA = (
    "id bigint, Name string, population bigint, `micro-region` struct<id: bigint>"
)


def get_municipality_validation_rules() -> dict[str, Column]:
    """Return the rejection conditions for a flattened municipality record, keyed by reason."""
    return {
        "no_id": F.col("id").isNull(),
        "blank_name": F.col("name").isNull() | F.col("name").rlike(r"\A[ \t\r\n]*\z"),
        "negative_population": F.col("population") < 0,
        "no_state": F.col("microregion_state_id").isNull(),
    }
