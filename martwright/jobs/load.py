"""Load job: ingest landed CSV files into the raw tables and record them in the load log.

A file is logged only after its rows are written. A crash between the two writes makes the next run
append the file again, and cleaning deduplicates the rows; the reverse order could lose a file.

Failed files are recorded in ``refused_files`` instead of the load log. They are retried when the file
or the load options change.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martwright.entities import ENTITIES, Entity
from martwright.errors import MalformedFilesError
from martwright.functions.clock import timestamp
from martwright.functions.file_names import CSV_SUFFIX
from martwright.operators.routing import route_files
from martwright.session import (
    checkpoint_to_scratch,
    materialize_union,
    materialized,
    map_concurrently,
    run_concurrently,
)
from martwright.sources.csv_lines import (
    PLAIN_CSV,
    CsvFormat,
    numbered_data_lines,
    parse_lines,
    aggregate_block_stats,
)
from martwright.sources.landing import (
    iter_file_batches,
    list_landing,
    small_file_read_settings,
    read_lines,
)
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import rejected_lines_spec
from martwright.warehouse.tables import RunTable

logger = logging.getLogger(__name__)

OUTCOMES = "file_name STRING, status STRING, target_table STRING, rows_loaded BIGINT, rows_rejected BIGINT"


class OnError(Enum):
    """Error handling mode for malformed lines. Each value describes what is excluded from the load."""

    SKIP_LINE = "itself, and it goes to the table of rejected lines"
    SKIP_FILE = "its file"
    ABORT = "all files of its kind in the batch, and the job raises"


class Selection(Enum):
    """SQL predicate that selects which routed files to load."""

    NEW = "logged_at IS NULL"
    CHANGED = "landed_at > logged_at"
    ALL = "TRUE"


@dataclass(frozen=True)
class LoadOptions:
    """Options for the load job. Batch size limits how much data is cached at once and reprocessed after a restart."""

    entities: Sequence[Entity] = ENTITIES
    selection: Selection = Selection.NEW
    on_error: OnError = OnError.SKIP_FILE
    csv_format: CsvFormat = PLAIN_CSV
    suffix: str = CSV_SUFFIX
    files_per_batch: int = 20_000
    bytes_per_batch: int = 128 << 30

    @property
    def read_as(self) -> str:
        """The options that affect a file's load outcome, serialized as a string."""
        return f"delimiter {self.csv_format.delimiter!r}, quoted {self.csv_format.quoted}, {self.on_error.name}"


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """Result of a load.

    Attributes:
        status: ``success``, or ``no_csv_files`` if the folder contained no CSV files.
        files: One row per file, with ``file_name``, ``status``, ``target_table``, ``rows_loaded`` and
            ``rows_rejected``. Processed files are ``loaded``, ``partial`` or ``failed``; the others
            keep their routing status.
    """

    status: str
    files: DataFrame


def load_files(
    warehouse: Warehouse,
    load_time: datetime,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    upload_times: DataFrame | None = None,
    before_logging: Callable[[], None] = lambda: None,
) -> LoadReport:
    """Append the selected landing files to the raw tables, and record those that did not fail in the load log.

    Args:
        upload_times: One ``landed_at`` per ``file_name``, overriding the file system timestamps.
        before_logging: Callback invoked for each batch after its rows are written.
    """
    files = list_landing(warehouse.spark, warehouse.landing_folder)
    if upload_times is not None:
        files = files.drop("landed_at").join(upload_times, "file_name", "left")
    # Checkpoint the selection, because this load appends to the tables it is derived from.
    routed = checkpoint_to_scratch(_select_files(warehouse, files, options))

    skipped_count_exprs = (
        "0L AS rows_loaded",
        "coalesce(rejected_before, 0) AS rows_rejected",
    )
    skipped = routed.filter("NOT selected").selectExpr(
        "file_name", "status", "target_table", *skipped_count_exprs
    )

    def load_batch(batch_df: DataFrame, file_rows: list[Row]) -> DataFrame:
        outcomes = build_file_outcomes(
            batch_df, _append_batch(warehouse, file_rows, load_time, options)
        )
        before_logging()
        record_outcomes(
            warehouse, outcomes.withColumn("read_as", F.lit(options.read_as)), load_time
        )
        return outcomes.select(skipped.columns)

    batches = iter_file_batches(
        routed.filter("selected"), options.files_per_batch, options.bytes_per_batch
    )
    processed = materialize_union(
        warehouse.spark, starmap(load_batch, batches), OUTCOMES
    )
    status = (
        "no_csv_files" if routed.filter("status != 'ignored'").isEmpty() else "success"
    )
    logger.info("load from %s: %s", warehouse.landing_folder, status)
    return LoadReport(status, skipped.union(processed))


def _select_files(
    warehouse: Warehouse, files: DataFrame, options: LoadOptions
) -> DataFrame:
    """Route the files and flag as ``selected`` those that match the options and are not already known to fail."""
    join_keys = ["file_name", "size_bytes", "landed_at"]
    prior_failures = warehouse.refused_files.rows().filter(
        F.col("read_as") == options.read_as
    )
    prior_failures = prior_failures.groupBy(join_keys).agg(
        F.max("rows_rejected").alias("rejected_before")
    )
    routed = route_files(files, warehouse.load_log.read(), options.suffix).join(
        prior_failures, join_keys, "left"
    )
    matches_entity = F.col("target_table").isin(
        [entity.raw_table for entity in options.entities]
    )
    selected = (
        matches_entity & F.expr(options.selection.value) & F.isnull("rejected_before")
    )
    status = F.expr("IF(rejected_before IS NULL, status, 'failed')")
    return routed.withColumns({"selected": selected.eqNullSafe(True), "status": status})


def _append_batch(
    warehouse: Warehouse, batch: list[Row], load_time: datetime, options: LoadOptions
) -> DataFrame:
    """Load a batch with one scan and one append per raw table, regardless of the number of files."""

    def get_file_names(entity: Entity) -> list[str]:
        return [
            file.file_name for file in batch if file.target_table == entity.raw_table
        ]

    def append_entity_files(entity: Entity) -> DataFrame:
        lines = read_lines(
            warehouse.spark, warehouse.landing_folder, get_file_names(entity)
        )
        return append_lines(warehouse, entity, lines, load_time, options)

    with small_file_read_settings(warehouse.spark):
        return reduce(
            DataFrame.union,
            map_concurrently(
                warehouse.spark,
                append_entity_files,
                filter(get_file_names, options.entities),
            ),
        )


def append_lines(
    warehouse: Warehouse,
    entity: Entity,
    lines: DataFrame,
    load_time: datetime,
    options: LoadOptions = DEFAULT_OPTIONS,
    *,
    redo: bool = False,
) -> DataFrame:
    """Parse the lines of complete files and append those that pass validation to the entity's raw table.

    ``lines`` has ``file_name``, ``block_start``, ``line_id`` and ``line_text``. Lines are parsed once
    and cached, because a file must be fully validated before any of its rows can be written.
    Returns ``rows_loaded`` and ``rows_rejected`` per ``file_name``.
    """
    file_predicate = (
        "TRUE" if options.on_error is OnError.SKIP_LINE else "bad_lines = 0"
    )
    parsed = parse_lines(lines, entity.columns, options.csv_format)
    # Valid lines don't need their raw text after parsing; replacing it with a placeholder halves the cache size.
    parsed = parsed.withColumn(
        "line_text", F.expr("IF(problem IS NULL, 'typed', line_text)")
    ).persist()
    try:
        block_stats = materialized(aggregate_block_stats(parsed))
        row_counts = block_stats.filter("block_start = 0").selectExpr(
            "file_name",
            f"IF({file_predicate}, good_lines, 0) AS rows_loaded",
            "bad_lines AS rows_rejected",
        )
        data_lines = numbered_data_lines(parsed, block_stats)
        malformed = data_lines.filter("problem IS NOT NULL")
        if options.on_error is OnError.ABORT:
            _raise_if_malformed(malformed)
        if options.on_error is OnError.SKIP_LINE:
            warehouse.open(RunTable, rejected_lines_spec(entity)).add_run(
                malformed, load_time
            )
        # Skip the write if there are no rows, since even an empty run would trigger downstream merges.
        if _report_line_counts(entity, row_counts):
            warehouse.raw(entity).add_run(
                data_lines.filter(f"problem IS NULL AND {file_predicate}"),
                load_time,
                redo=redo,
            )
        return row_counts
    finally:
        parsed.unpersist()


def _report_line_counts(entity: Entity, row_counts: DataFrame) -> int:
    """Log the number of malformed files and return the number of rows to load."""
    rows_to_load, malformed_file_count, worst_file = row_counts.selectExpr(
        "sum(rows_loaded)",
        "count_if(rows_rejected > 0)",
        "max_by(file_name, rows_rejected)",
    ).first()
    if malformed_file_count:
        logger.warning(
            "%d %s files have malformed lines, most of all %s",
            malformed_file_count,
            entity.name,
            worst_file,
        )
    return rows_to_load or 0


def _raise_if_malformed(malformed: DataFrame) -> None:
    line = (
        malformed.select("file_name", "line_no", "problem")
        .orderBy("file_name", "line_no")
        .first()
    )
    if line is not None:
        raise MalformedFilesError(
            f"line {line.line_no} of {line.file_name} is malformed: {line.problem}"
        )


def build_file_outcomes(files: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Add row counts and ``status`` to processed files. Empty files have no counts and are marked as loaded."""
    files_with_counts = files.join(row_counts, "file_name", "left").fillna(
        0, ["rows_loaded", "rows_rejected"]
    )
    status = "CASE WHEN rows_rejected = 0 THEN 'loaded' WHEN rows_loaded = 0 THEN 'failed' ELSE 'partial' END"
    return files_with_counts.withColumn("status", F.expr(status))


def record_outcomes(
    warehouse: Warehouse,
    outcomes: DataFrame,
    load_time: datetime,
    *,
    redo: bool = False,
) -> None:
    """Record failed files in ``refused_files`` and all other processed files in the load log."""
    failed_files = outcomes.filter("status = 'failed'").hint("rebalance")
    run_concurrently(
        warehouse.spark,
        lambda: log_files(warehouse, outcomes.filter("status != 'failed'"), load_time),
        lambda: warehouse.refused_files.add_run(failed_files, load_time, redo=redo),
    )


def log_files(warehouse: Warehouse, files: DataFrame, load_time: datetime) -> None:
    """Append one entry per ``file_name`` to the load log."""
    warehouse.load_log.append(
        files.select("file_name", timestamp(load_time).alias("load_time")).hint(
            "rebalance"
        )
    )
