"""Warehouse setup job."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa

from martwright.entities import ENTITIES
from martwright.sources.storage import make_folder
from martwright.warehouse.access import create_mart_views
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import ROLE_MAP, RUN_LOG

# Default (role, region) access grants for a new warehouse.
INITIAL_GRANTS = (
    ("ASIA", "Asia"),
    ("NORTH AMERICA", "North America"),
    ("EUROPE", "Europe"),
)


def set_up_warehouse(warehouse: Warehouse, *, replace: bool = False) -> None:
    """Create the landing folder, tables, initial grants and views if they do not exist.

    With ``replace``, the raw and clean tables, the mart and the grants are recreated. The load log and the
    landed files are preserved, so reloading those files requires ``Selection.ALL``.
    """
    make_folder(warehouse.spark, warehouse.landing_folder)
    tables = [*warehouse.main_tables(), *map(warehouse.refused, ENTITIES)]
    if replace:
        for table in tables:
            if table is not warehouse.load_log:
                table.recreate()
        if warehouse.database.has(RUN_LOG.name):
            warehouse.run_log.recreate()
    if warehouse.role_map.read().isEmpty():
        grant(warehouse, INITIAL_GRANTS)
    for clean_table in map(warehouse.clean, ENTITIES):
        view_name = warehouse.database.name_of(clean_table.spec.name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {clean_table.current_sql()}"
        )
    create_mart_views(warehouse)


def grant(warehouse: Warehouse, grants: Iterable[tuple[str, str]]) -> None:
    """Grant roles access to regions, given as ``(role, region)`` pairs."""
    rows = pa.Table.from_pylist(
        [dict(zip(ROLE_MAP.columns, pair, strict=True)) for pair in grants]
    )
    warehouse.role_map.append(warehouse.spark.createDataFrame(rows, ROLE_MAP.schema))
