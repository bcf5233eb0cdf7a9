"""Read an export of a warehouse's inputs: a folder with one ``<table>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.entities import CUSTOMERS, SALES, VERSION_COLUMN, Entity
from martwright.sources.uploads import UPLOADS
from martwright.warehouse.specs import LOAD_LOG, ROLE_MAP, TableSpec, raw_spec

SIGNUPS = TableSpec(
    "counter_signups",
    {
        name: sql_type
        for name, sql_type in CUSTOMERS.columns.items()
        if name != VERSION_COLUMN
    },
)


@dataclass(frozen=True)
class Export:
    """Reads the exported tables with their declared schemas, listing each table's files only once."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def raw(self, entity: Entity) -> DataFrame:
        """Return all raw rows of an entity, including ``file_name`` and ``load_time``."""
        return self._read(raw_spec(entity))

    @property
    def sales(self) -> DataFrame:
        """The raw sales."""
        return self.raw(SALES)

    @property
    def customers(self) -> DataFrame:
        """The raw customers."""
        return self.raw(CUSTOMERS)

    @property
    def signups(self) -> DataFrame:
        """The account signups entered at store counters. No load job reads this table."""
        return self._read(SIGNUPS)

    @property
    def uploads(self) -> DataFrame:
        """The journal of uploads to the landing folder, including file contents."""
        return self._read(UPLOADS)

    @property
    def load_log(self) -> DataFrame:
        """The log of the files loaded so far."""
        return self._read(LOAD_LOG)

    @property
    def grants(self) -> DataFrame:
        """The regions granted to each role."""
        return self._read(ROLE_MAP)

    def _read(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            self._opened[spec.name] = self.spark.read.schema(spec.schema).parquet(
                f"{self.folder}/{spec.name}.parquet"
            )
        return self._opened[spec.name]


def get_load_times(*raw_tables: DataFrame) -> DataFrame:
    """Return the distinct ``load_time`` values across the raw tables, one row per run."""
    return reduce(
        DataFrame.union, (df.select("load_time") for df in raw_tables)
    ).distinct()


def collect_run_times(*raw_tables: DataFrame) -> list[datetime]:
    """Collect the raw tables' distinct load times in ascending order, for jobs that process runs sequentially."""
    return sorted(row.load_time for row in get_load_times(*raw_tables).collect())
