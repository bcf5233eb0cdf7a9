"""Table specifications for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from martwright.entities import CUSTOMERS, SALES, Entity
from martwright.functions.clock import UTC_NOW_SQL
from martwright.operators.mart import MART_COLUMNS


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and bucketing.

    Attributes:
        name: The user-facing table name.
        columns: Names and SQL types of the data columns.
        bookkeeping: Metadata columns, which describe the stored row rather than the business record.
        key: The columns that identify a row.
        required: Non-nullable columns. Writing a null to any of them fails.
        defaults: Default SQL expressions for columns omitted from a write. Explicit nulls are preserved.
        bucket_by: The bucketing column for a large table, which avoids shuffling the table during merges.
    """

    name: str
    columns: Mapping[str, str]
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        """All data and metadata columns."""
        return {**self.columns, **self.bookkeeping}

    @property
    def schema(self) -> str:
        """The stored columns as a DDL schema string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.stored_columns.items()
        )


LINEAGE_COLUMNS = {"file_name": "STRING", "load_time": "TIMESTAMP_NTZ"}

LOAD_LOG = TableSpec(
    "file_load_log",
    LINEAGE_COLUMNS,
    key=("file_name",),
    defaults={"load_time": UTC_NOW_SQL},
)

REJECTED_FILES = TableSpec(
    "refused_files",
    {**LINEAGE_COLUMNS, "rows_rejected": "BIGINT"},
    bookkeeping={
        "size_bytes": "BIGINT",
        "landed_at": "TIMESTAMP_NTZ",
        "read_as": "STRING",
    },
)

RUN_LOG = TableSpec(
    "run_log",
    {
        "table_name": "STRING",
        "inserted": "BIGINT",
        "updated": "BIGINT",
        "total_count": "BIGINT",
    },
)

ROLE_MAP = TableSpec(
    "role_region_map", {"role_name": "STRING", "allowed_region": "STRING"}
)

MART = TableSpec(
    "sales_customers_mart",
    {name: {**CUSTOMERS.columns, **SALES.columns}[name] for name in MART_COLUMNS},
    bookkeeping={"action": "STRING"},
    key=("sale_id",),
    required=("sale_id",),
    bucket_by="sale_id",
)


def raw_spec(entity: Entity) -> TableSpec:
    """Return the spec for the raw table, which holds every ingested row unchanged."""
    return TableSpec(entity.raw_table, entity.columns, LINEAGE_COLUMNS)


def clean_spec(entity: Entity) -> TableSpec:
    """Return the spec for the clean table, which holds one row per key.

    Streaming jobs also populate ``load_time`` and the ``delivered_`` columns (the values before clamping),
    which they use as tie-breakers across batches.
    """
    unclamped_cols = {
        f"delivered_{name}": entity.columns[name] for name in entity.clamped
    }
    return TableSpec(
        entity.clean_table,
        entity.columns,
        bookkeeping={
            "action": "STRING",
            "load_time": "TIMESTAMP_NTZ",
            **unclamped_cols,
        },
        key=(entity.key,),
        required=entity.required,
        defaults=entity.defaults,
        bucket_by=entity.key,
    )


def merge_rejects_spec(entity: Entity) -> TableSpec:
    """Return the spec for the latest record versions that a merge rejected, stored with their original values."""
    return TableSpec(
        f"{entity.clean_table}_refused",
        {**entity.columns, "action": "STRING", "reasons": "STRING"},
    )


def quarantine_spec(entity: Entity) -> TableSpec:
    """Return the spec for the quarantine table, which holds raw rows rejected during cleaning."""
    columns = {**entity.columns, **LINEAGE_COLUMNS, "reasons": "STRING"}
    return TableSpec(
        f"rejected_{entity.name}", columns, bookkeeping={"has_valid_version": "BOOLEAN"}
    )


def rejected_lines_spec(entity: Entity) -> TableSpec:
    """Return the spec for the malformed lines skipped by a permissive load."""
    columns = {
        "file_name": "STRING",
        "line_no": "BIGINT",
        "problem": "STRING",
        "line_text": "STRING",
    }
    return TableSpec(f"rejected_{entity.name}_lines", columns)


def restored_name(entity: Entity) -> str:
    """Return the target table name for a point-in-time restore of the clean table."""
    return f"{entity.clean_table}_restored"


def cleaned_name(entity: Entity) -> str:
    """Return the name of the intermediate table between raw and clean, which holds the latest valid version per key."""
    return f"cleaned_{entity.name}"


def clone_name(entity: Entity, snapshot_time: datetime) -> str:
    """Return the name of the clean table clone that the snapshot job creates at ``snapshot_time``."""
    return f"{entity.clean_table.upper()}_CLONE_{snapshot_time:%Y%m%d_%H%M%S}"
