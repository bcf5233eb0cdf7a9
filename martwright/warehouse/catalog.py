"""The warehouse catalog: a Spark database and the root location of its tables and landing folder."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from typing import TypeVar

from pyspark.sql import SparkSession

from martwright.entities import ENTITIES, Entity
from martwright.session import get_shuffle_partitions
from martwright.sources.storage import make_folder
from martwright.warehouse import specs
from martwright.warehouse.access import create_mart_views
from martwright.warehouse.database import Database
from martwright.warehouse.specs import TableSpec
from martwright.warehouse.tables import RunTable, Table, VersionedTable

Handle = TypeVar("Handle", bound=Table)


class Warehouse:
    """Entry point to a warehouse. Creates the database immediately and each table lazily on first access.

    All state is stored in the tables, so a new instance on the same database resumes where the last one stopped.
    If the mart and role map exist, the role-filtered views from :mod:`.access` are registered in the session.

    Args:
        database: The Spark database name.
        location: The root folder, on storage shared by all executors.
        buckets: The bucket count for new keyed tables. Defaults to the session's shuffle partition count.
            Aim for about a gigabyte of clean sales per bucket.
        disposable: Whether this is a new, single-run warehouse, in which dropping data also deletes its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        buckets: int | None = None,
        *,
        disposable: bool = False,
    ):
        self.spark = spark
        self.location = make_folder(spark, location)
        self.landing_folder = f"{self.location}/landing"
        self.database = Database(
            spark,
            database,
            self.location,
            buckets or get_shuffle_partitions(spark),
            disposable,
        )
        self.database.create()
        self._opened: dict[str, Table] = {}
        self._opening = threading.Lock()
        if not disposable and all(
            map(self.database.has, (f"{specs.MART.name}_history", specs.ROLE_MAP.name))
        ):
            create_mart_views(self)

    def reopened(self) -> Warehouse:
        """Return a copy of this warehouse with no cached table handles, as after a job restart."""
        warehouse = copy(self)
        warehouse._opened = {}
        return warehouse

    @contextmanager
    def shuffling_into_buckets(self) -> Iterator[None]:
        """Temporarily set the session's shuffle partition count to the bucket count.

        Rows grouped by a table's key are then already aligned with its buckets, which avoids a second shuffle.
        """
        conf_key = "spark.sql.shuffle.partitions"
        previous_value = self.spark.conf.get(conf_key, None)
        self.spark.conf.set(conf_key, self.database.buckets)
        try:
            yield
        finally:
            if previous_value is None:
                self.spark.conf.unset(conf_key)
            else:
                self.spark.conf.set(conf_key, previous_value)

    def open(self, table_cls: type[Handle], spec: TableSpec) -> Handle:
        """Return a cached handle for ``spec``, creating the table if it does not exist."""
        with self._opening:
            if spec.name not in self._opened:
                self._opened[spec.name] = table_cls(self.database, spec)
            return self._opened[spec.name]

    def raw(self, entity: Entity) -> RunTable:
        """Return the entity's raw table, which holds every ingested row."""
        return self.open(RunTable, specs.raw_spec(entity))

    def clean(self, entity: Entity) -> VersionedTable:
        """Return the entity's clean table, which holds one row per key."""
        return self.open(VersionedTable, specs.clean_spec(entity))

    def refused(self, entity: Entity) -> RunTable:
        """Return the table of rows rejected by merges into the entity's clean table."""
        return self.open(RunTable, specs.merge_rejects_spec(entity))

    @property
    def mart(self) -> VersionedTable:
        """The unfiltered mart, for the jobs that maintain it. Consumers should use :mod:`.access`."""
        return self.open(VersionedTable, specs.MART)

    @property
    def load_log(self) -> Table:
        """The load log, with one entry per loaded file."""
        return self.open(Table, specs.LOAD_LOG)

    @property
    def refused_files(self) -> RunTable:
        """The rejected files table, with one entry per upload from which no rows could be loaded."""
        return self.open(RunTable, specs.REJECTED_FILES)

    @property
    def run_log(self) -> RunTable:
        """The run log, with per-table row counts for each completed run of the main job."""
        return self.open(RunTable, specs.RUN_LOG)

    @property
    def role_map(self) -> Table:
        """The regions granted to each role."""
        return self.open(Table, specs.ROLE_MAP)

    def versioned_tables(self) -> list[VersionedTable]:
        """Return the two clean tables and the mart."""
        return [*map(self.clean, ENTITIES), self.mart]

    def main_tables(self) -> list[Table]:
        """Return the seven user-facing tables."""
        return [
            *map(self.raw, ENTITIES),
            *self.versioned_tables(),
            self.load_log,
            self.role_map,
        ]

    def unused_folders(self) -> list[str]:
        """List the folders of replaced tables and expired runs. They are no longer read and can be deleted to free space."""
        tables = [*self.main_tables(), *map(self.refused, ENTITIES)]
        table_names = [table.storage_name for table in tables] + [specs.RUN_LOG.name]
        table_names += [
            name_fn(entity)
            for name_fn in (specs.restored_name, specs.cleaned_name)
            for entity in ENTITIES
        ]
        replaced_folders = [
            folder
            for name in table_names
            for folder in self.database.folders_of(name)[:-1]
        ]
        tables_with_retention = [*self.versioned_tables(), *map(self.refused, ENTITIES)]
        return replaced_folders + [
            folder
            for table in tables_with_retention
            for folder in table.expired_folders()
        ]
