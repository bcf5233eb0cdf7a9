"""Wrappers for the warehouse's catalog tables. All are plain Parquet tables, written with ``INSERT``.

Spark cannot update Parquet in place, and the cost of rewriting a table on each run would scale with
the table size rather than the run size. Each run therefore only appends a partition. A keyed table
resolves to the latest version per key, and time travel works by filtering out later partitions.

Only one writer is active at a time. A new partition is registered in the catalog only after its
write succeeds, so each run becomes visible to readers atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.errors import HistoryUnavailableError, OutOfOrderRun
from martwright.functions.clock import TICK, run_id, run_id_column, timestamp, utc_now
from martwright.operators.constraints import require_not_null
from martwright.operators.history import get_latest_versions
from martwright.session import estimate_size_bytes, fits_broadcast
from martwright.sources.storage import list_folders
from martwright.warehouse.database import Database
from martwright.warehouse.specs import TableSpec

RETENTION = timedelta(days=7)

# Suffix of the partition into which expiry compacts all runs up to and including that run.
COMPACTED_SUFFIX = "-folded"

# Maximum size of the join keys that one task may hold in a hash table.
KEY_BYTES_PER_BUCKET = 64 << 20


class Table:
    """An unpartitioned table. Instantiation creates the table, or re-registers it if only its files exist."""

    partitioning = ""

    def __init__(self, database: Database, spec: TableSpec):
        self.database = database
        self.spark = database.spark
        self.spec = spec
        self.name = database.name_of(self.storage_name)
        self.folder = max(database.folders_of(self.storage_name), default=None)
        if database.lists(self.storage_name):
            return
        if self.folder is None:
            self._create(database.new_folder(self.storage_name))
        else:
            self._create(self.folder)
            self._recover_partitions()

    @property
    def storage_name(self) -> str:
        """The table's name in the catalog."""
        return self.spec.name

    @property
    def stored_columns(self) -> dict[str, str]:
        """Names and SQL types of all columns in the data files."""
        return self.spec.stored_columns

    def recreate(self) -> None:
        """Replace the table with an empty one."""
        self.database.unlist(self.storage_name)
        self._create(self.database.new_folder(self.storage_name))

    def _create(self, folder: str | None) -> None:
        self.folder = folder
        defaults = {
            name: f" DEFAULT {value}" for name, value in self.spec.defaults.items()
        }
        columns = ", ".join(
            f"{name} {dtype}{defaults.get(name, '')}"
            for name, dtype in self.stored_columns.items()
        )
        ddl = f"({columns}) USING parquet {self.partitioning}"
        if self.spec.bucket_by:
            ddl += f" CLUSTERED BY ({self.spec.bucket_by}) INTO {self.database.buckets_in(folder)} BUCKETS"
        self.database.adopt(self.storage_name, ddl, folder)

    def _recover_partitions(self) -> None:
        if self.partitioning:
            self.spark.catalog.recoverPartitions(self.name)

    def rows(self) -> DataFrame:
        """Return all stored rows, including metadata columns."""
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """Return the table with only its user-facing columns."""
        return self.rows().selectExpr(*self.spec.columns)

    def append(self, df: DataFrame) -> None:
        """Append rows by column name. Missing columns get their defaults, and extra columns are ignored."""
        self._insert(self.in_buckets(df), f"INTO {self.name}")

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets. Spark skips the shuffle if it knows they already match.

        Joining the result to the table does not shuffle the table, and writing it produces one file per bucket.
        """
        bucket_key = self.spec.bucket_by
        return (
            df.repartition(self.database.buckets_in(self.folder), bucket_key)
            if bucket_key
            else df
        )

    def _insert(self, df: DataFrame, target: str, *partition_columns: str) -> None:
        columns = [name for name in self.stored_columns if name in df.columns] + list(
            partition_columns
        )
        statement = f"INSERT {target} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {{rows}}"
        df.sparkSession.sql(statement, rows=require_not_null(df, self.spec.required))
        if df.sparkSession is not self.spark:
            # Streaming micro-batches run in a separate session, which has its own file listing cache.
            self.spark.catalog.refreshTable(self.name)


class BatchTable(Table):
    """The sink table for one stream, with one partition per micro-batch."""

    partitioning = "PARTITIONED BY (batch_id BIGINT)"

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, overwriting the output of any earlier attempt."""
        self._insert(df, f"OVERWRITE {self.name} PARTITION (batch_id = {batch_id})")


class RunTable(Table):
    """An append-only table with one partition per run, which makes any range of runs cheap to read."""

    partitioning = (
        "PARTITIONED BY (run_id STRING) OPTIONS (partitionOverwriteMode 'dynamic')"
    )
    time_column = "load_time"

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.spec.stored_columns, self.time_column: "TIMESTAMP_NTZ"}

    def runs(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> list[datetime]:
        """Return the stored run times within a range, in ascending order. Reads only catalog metadata."""
        run_times = sorted(
            {_parse_run_time(partition) for partition in self._partitions()}
        )
        return [
            run
            for run in run_times
            if (after is None or run > after) and (until is None or run <= until)
        ]

    def last_run(self) -> datetime | None:
        """Return the time of the latest stored run."""
        return max(self.runs(), default=None)

    def exists_since(self) -> datetime:
        """Return the table's creation time or its first run time, whichever is earlier."""
        return min([self.database.created_at(self.folder), *self.runs()])

    def written_at(self, run_time: datetime) -> DataFrame:
        """Return the rows written by the run at ``run_time``."""
        return self.rows(run_time - TICK, run_time)

    def rows(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the rows written by runs between ``after`` (exclusive) and ``until`` (inclusive)."""
        df = super().rows()
        if after is not None:
            df = df.filter(f"run_id >= '{run_id(after + TICK)}'")
        if until is not None:
            df = df.filter(f"run_id < '{run_id(until + TICK)}'")
        return df.drop("run_id")

    def state(self, as_of: datetime | None = None) -> DataFrame:
        """Return a snapshot of all runs at or before ``as_of``, including metadata columns."""
        return self.rows(until=as_of)

    def read(self) -> DataFrame:
        return self.state().selectExpr(*self.spec.columns)

    def as_of(self, snapshot_time: datetime, now: datetime | None = None) -> DataFrame:
        """Read the table as of ``snapshot_time``, which must be within its lifetime and the retention period."""
        now = now or utc_now()
        if not now - RETENTION <= snapshot_time <= now:
            raise HistoryUnavailableError(
                f"{snapshot_time} is not within the {RETENTION.days} days before {now}"
            )
        if snapshot_time < self.exists_since():
            raise HistoryUnavailableError(
                f"{self.name} keeps no state as early as {snapshot_time}"
            )
        return self.state(snapshot_time).selectExpr(*self.spec.columns)

    def ago(self, offset: timedelta, now: datetime | None = None) -> DataFrame:
        """Read the table as of ``now - offset``."""
        now = now or utc_now()
        return self.as_of(now - offset, now)

    def append(self, df: DataFrame) -> None:
        """Append rows that already include their run times, in a single write regardless of the number of runs."""
        with_run_id_df = self.in_buckets(df).withColumn(
            "run_id", run_id_column(self.time_column)
        )
        self._insert(with_run_id_df, f"INTO {self.name}", "run_id")

    def add_run(self, df: DataFrame, run_time: datetime, *, redo: bool = False) -> None:
        """Append rows to the run at ``run_time``. If ``redo`` is set, overwrite the output of any earlier attempt."""
        self._write_partition(
            df.withColumn(self.time_column, timestamp(run_time)), run_id(run_time), redo
        )

    def date_back(self, start_time: datetime) -> None:
        """Backdate the table by registering an empty partition at ``start_time``, if its history starts later."""
        if start_time < self.exists_since():
            self._list_partition(run_id(start_time))

    def fold(
        self, cutoff: datetime, get_retained_rows: Callable[[], DataFrame]
    ) -> None:
        """Compact the runs up to ``cutoff``, if there are several, into one partition of ``get_retained_rows()``.

        This also compacts their files. The old partitions are dropped only after the new one is complete,
        so an interruption loses no data and the next call finishes the compaction.
        """
        old_partitions = [
            partition
            for partition in self._partitions()
            if _parse_run_time(partition) <= cutoff
        ]
        if len(old_partitions) < 2:
            return
        compacted_partition = (
            run_id(_parse_run_time(old_partitions[-1])) + COMPACTED_SUFFIX
        )
        if compacted_partition not in old_partitions:
            self._write_partition(get_retained_rows(), compacted_partition, redo=True)
        self._drop_folded_runs()

    def expired_folders(self) -> list[str]:
        """Return the folders of expired runs that were dropped from the table but still exist in storage."""
        folders = list_folders(self.spark, self.folder) if self.folder else []
        return _get_superseded_partitions(
            [
                folder
                for folder in folders
                if folder.startswith(f"{self.folder}/run_id=")
            ]
        )

    def _drop_folded_runs(self) -> None:
        if superseded_partitions := _get_superseded_partitions(self._partitions()):
            clauses = ", ".join(
                f"PARTITION (run_id = '{partition}')"
                for partition in superseded_partitions
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP {clauses}")

    def _recover_partitions(self) -> None:
        super()._recover_partitions()
        self._drop_folded_runs()

    def _write_partition(self, df: DataFrame, partition: str, redo: bool) -> None:
        if not redo:
            self._insert(df, f"INTO {self.name} PARTITION (run_id = '{partition}')")
            return
        # Only a dynamic overwrite can read from its target table, and it does not register empty partitions.
        self._insert(
            df.withColumn("run_id", F.lit(partition)),
            f"OVERWRITE {self.name}",
            "run_id",
        )
        self._list_partition(partition)

    def _list_partition(self, partition: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (run_id = '{partition}')"
        )

    def _partitions(self) -> list[str]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(row.partition.removeprefix("run_id=") for row in partition_rows)


class VersionedTable(RunTable):
    """A keyed table, stored as ``<name>_history``. Each run appends only the rows it changed."""

    time_column = "committed_at"

    @property
    def storage_name(self) -> str:
        return f"{self.spec.name}_history"

    def state(
        self, as_of: datetime | None = None, *, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version per key at ``as_of``, optionally filtered to the keys in ``only``.

        The result is a snapshot, so runs written later do not affect it.
        """
        partitions = self._partitions()
        visible = [
            partition
            for partition in partitions
            if as_of is None or _parse_run_time(partition) <= as_of
        ]
        if any(
            partition.endswith(COMPACTED_SUFFIX)
            for partition in partitions[len(visible) :]
        ):
            raise HistoryUnavailableError(
                f"the state of {self.name} at {as_of} has expired"
            )
        df = self.rows(until=_parse_run_time(visible[-1]) if visible else datetime.min)
        df = df if only is None else self.restricted(df, only)
        return get_latest_versions(df, self.spec.key) if len(visible) > 1 else df

    def restricted(self, versions_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Semi-join ``versions_df`` to ``keys_df``. Avoids sorting the versions unless the key set is very large."""
        keys_df = keys_df.select(*self.spec.key)
        if fits_broadcast(keys_df):
            keys_df = F.broadcast(keys_df)
        elif estimate_size_bytes(
            keys_df
        ) <= KEY_BYTES_PER_BUCKET * self.database.buckets_in(self.folder):
            keys_df = self.in_buckets(keys_df.distinct()).hint("shuffle_hash")
        else:
            keys_df = keys_df.distinct()
        return versions_df.join(keys_df, list(self.spec.key), "left_semi")

    def keeps_runs_after(self, cutoff: datetime) -> bool:
        """Return True if expiry has not compacted any run later than ``cutoff``."""
        return not any(
            name.endswith(COMPACTED_SUFFIX) and _parse_run_time(name) > cutoff
            for name in self._partitions()
        )

    def versions(self) -> DataFrame:
        """Return all retained versions, deduplicating any that an interrupted expiry left in two partitions."""
        return get_latest_versions(self.rows(), [*self.spec.key, self.time_column])

    def count(self) -> int:
        """Return the current row count, reading only the key columns."""
        return self.rows().select(*self.spec.key).distinct().count()

    def check_next_run(self, run_time: datetime) -> None:
        """Raise unless ``run_time`` is later than every commit, as an out-of-order run would change past snapshots."""
        last_commit = self.last_run()
        if last_commit is not None and run_time <= last_commit:
            raise OutOfOrderRun(
                f"{self.name} was last committed at {last_commit}, so no run can take place at {run_time}"
            )

    def commit(
        self, changes_df: DataFrame, run_time: datetime, *, bucketed: bool = False
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key. All other rows are unchanged.

        Set ``bucketed`` if :meth:`in_buckets` was already applied; Spark loses that information at a checkpoint.
        """
        self.check_next_run(run_time)
        self.add_run(
            changes_df if bucketed else self.in_buckets(changes_df), run_time, redo=True
        )

    def expire(self, cutoff: datetime) -> None:
        """Drop the versions superseded at or before ``cutoff``. Later snapshots are unaffected."""
        self.fold(cutoff, lambda: self.state(cutoff))

    def current_sql(self) -> str:
        """Return the SQL equivalent of :meth:`read`, for use in views."""
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.spec.key)} ORDER BY committed_at DESC)"
        return f"SELECT {', '.join(self.spec.columns)} FROM (SELECT *, {row_number_sql} AS age FROM {self.name}) WHERE age = 1"


def _parse_run_time(partition: str) -> datetime:
    return datetime.fromisoformat(partition.removesuffix(COMPACTED_SUFFIX))


def _get_superseded_partitions(partitions: list[str]) -> list[str]:
    last_compacted = max(
        (partition for partition in partitions if partition.endswith(COMPACTED_SUFFIX)),
        default="",
    )
    return [partition for partition in partitions if partition < last_compacted]
