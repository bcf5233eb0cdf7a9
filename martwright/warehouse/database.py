"""The warehouse's Spark database and the storage layout of its tables.

Tables are external, so dropping a table or partition does not delete files. Each table is stored in
``<location>/<table>/<creation time>_<buckets>``, and replacing it creates a new folder. This allows an
accidental replacement to be rolled back and lets a session without a metastore rediscover the tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import TableExistsError
from martwright.functions.clock import run_id, utc_now
from martwright.sources.storage import exists, list_folders, make_folder

# Distinguishes registered table folders from those left by failed writes. Spark ignores this name when reading.
_ADOPTED_MARKER = "_adopted"


@dataclass(frozen=True)
class Database:
    """Manages table names and locations. Only a ``disposable`` (single-run) database uses Spark-managed tables."""

    spark: SparkSession
    name: str
    location: str
    buckets: int
    disposable: bool
    opened_at: datetime = field(default_factory=utc_now)

    def create(self) -> None:
        """Create the database if it is not in the catalog. A disposable database must not already exist."""
        statement = f"CREATE DATABASE {'' if self.disposable else 'IF NOT EXISTS'} {_validate_identifier(self.name)}"
        self.spark.sql(f"{statement} LOCATION :location", {"location": self.location})

    def name_of(self, table: str) -> str:
        """Return the qualified name of a table."""
        return f"{self.name}.{_validate_identifier(table)}"

    def lists(self, table: str) -> bool:
        """Return whether a table or view with this name is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def has(self, table: str) -> bool:
        """Return whether a table exists, either in the catalog or only in storage."""
        return self.lists(table) or bool(self.folders_of(table))

    def folders_of(self, table: str) -> list[str]:
        """List a table's past and current folders, oldest first. The last one is current."""
        folders = (
            []
            if self.disposable
            else list_folders(self.spark, f"{self.location}/{table.lower()}")
        )
        return [
            folder
            for folder in folders
            if exists(self.spark, f"{folder}/{_ADOPTED_MARKER}")
        ]

    def new_folder(self, table: str) -> str | None:
        """Return a path for a new or replaced table, or ``None`` if managed. It is ignored until passed to :meth:`adopt`."""
        return (
            None
            if self.disposable
            else f"{self.location}/{table.lower()}/{run_id(utc_now())}_{self.buckets}"
        )

    def adopt(self, table: str, ddl: str, folder: str | None) -> None:
        """Register a table with the columns and options in ``ddl``, as an external table if ``folder`` is given."""
        if folder is None:
            self.spark.sql(f"CREATE TABLE {self.name_of(table)} {ddl}")
            return
        make_folder(self.spark, f"{folder}/{_ADOPTED_MARKER}")
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} {ddl} LOCATION :folder",
            {"folder": folder},
        )

    def buckets_in(self, folder: str | None) -> int:
        """Return the bucket count that the table in ``folder`` was created with."""
        return self.buckets if folder is None else int(folder.rpartition("_")[2])

    def created_at(self, folder: str | None) -> datetime:
        """Return the creation time of the table in ``folder``, or of the database itself if it is disposable."""
        if folder is None:
            return self.opened_at
        return datetime.fromisoformat(folder.rpartition("/")[2].partition("_")[0])

    def unlist(self, table: str) -> None:
        """Drop a table from the catalog."""
        self._check_replaceable(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")

    def read(self, table: str) -> DataFrame:
        """Read a table or view by name, falling back to its Parquet files if it is not in the catalog."""
        if not self.lists(table) and (folders := self.folders_of(table)):
            return self.spark.read.parquet(folders[-1])
        return self.spark.table(self.name_of(table))

    def save_as(self, df: DataFrame, table: str, *, replace: bool = False) -> None:
        """Save a DataFrame as a table. Raise ``TableExistsError`` if it exists and ``replace`` is not set."""
        if not replace and self.has(table):
            raise TableExistsError(f"{self.name_of(table)} already exists")
        self._check_replaceable(table)
        folder = self.new_folder(table)
        if folder is None:
            df.write.saveAsTable(
                self.name_of(table), format="parquet", mode="overwrite"
            )
            return
        df.write.parquet(folder)
        self.unlist(table)
        self.adopt(table, f"({df.schema.toNullable().toDDL()}) USING parquet", folder)

    def _check_replaceable(self, table: str) -> None:
        """Reject managed tables in a persistent database: they were created elsewhere, and dropping them deletes their files."""
        qualified_name = self.name_of(table)
        if (
            not self.disposable
            and self.lists(table)
            and self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise TableExistsError(
                f"{qualified_name} was not made by this library, which will not replace it"
            )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name
