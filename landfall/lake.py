"""Data lake layout: storage paths and table names shared by readers and writers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from landfall.functions.names import catalog_name

DEFAULT_SYSTEM = "geo"

# Matches separators, glob syntax, control characters, and a leading "." or "_" (hidden paths).
_UNSAFE_IN_FOLDER = re.compile(r"^[._]|[/\\:%*?\[\]{}\x00-\x1f]")
_MAX_FOLDER_BYTES = 255


def folder_name(name: str) -> str:
    """Escape ``name`` as a single path segment. Table names come from URLs and are untrusted."""
    if not name:
        raise ValueError("A system or table name must not be empty")
    escaped = _UNSAFE_IN_FOLDER.sub(lambda match: f"%{ord(match[0]):02X}", name)
    return escaped if len(escaped.encode()) <= _MAX_FOLDER_BYTES else catalog_name(name)


def day_path(day: date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


@dataclass(frozen=True)
class LandingZone:
    """Append-only Parquet under ``ROOT/SYSTEM/TABLE/year=YYYY/month=MM/day=DD``."""

    root: str
    system: str = DEFAULT_SYSTEM

    def table_folder(self, table: str) -> str:
        return (
            f"{self.root.rstrip('/')}/{folder_name(self.system)}/{folder_name(table)}"
        )

    def day_folder(self, table: str, day: date) -> str:
        return f"{self.table_folder(table)}/{day_path(day)}"

    def staging_folder(self, table: str) -> str:
        """Return the staging path, which is on the zone's file system but hidden from readers."""
        return LandingZone(
            f"{self.root.rstrip('/')}/_staging", self.system
        ).table_folder(table)


@dataclass(frozen=True)
class Lake:
    """A landing zone plus the warehouse directory and catalog namespaces for its derived tables."""

    zone: LandingZone
    warehouse: str
    raw_namespace: str = "raw"
    bronze_namespace: str = "bronze"

    @classmethod
    def under(
        cls, root: str, system: str = DEFAULT_SYSTEM, prefix: str | None = None
    ) -> Lake:
        """Create a lake under ``root`` with the namespaces ``PREFIX_raw`` and ``PREFIX_bronze``."""
        root = root.rstrip("/")
        prefix = prefix or catalog_name(system)
        zone = LandingZone(f"{root}/landing", system)
        return cls(zone, f"{root}/warehouse", f"{prefix}_raw", f"{prefix}_bronze")

    @property
    def history_namespace(self) -> str:
        return f"{self.bronze_namespace}_history"

    def raw_table(self, table: str) -> str:
        return f"{self.raw_namespace}.`{catalog_name(table)}`"

    def bronze_table(self, table: str) -> str:
        return f"{self.bronze_namespace}.`{catalog_name(table)}`"

    def history_table(self, table: str) -> str:
        return f"{self.history_namespace}.`{catalog_name(table)}`"

    def folder(self, layer: str, name: str) -> str:
        """Return a derived table's storage path, e.g. ``folder("bronze", "estados")``."""
        system = folder_name(self.zone.system)
        return f"{self.warehouse.rstrip('/')}/{layer}/{system}/{folder_name(name)}"
