"""Main pipeline job: load raw files, merge the clean tables, then merge the mart.

Each step derives its pending work from the stored tables. After a failure at any point, rerunning the job with
the same or a later timestamp produces the same clean tables and mart as an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from martwright.errors import OutOfOrderRun
from martwright.functions.clock import now_after
from martwright.jobs.clean import (
    DEFAULT_CLEAN_OPTIONS,
    CleanOptions,
    MergeReport,
    merge_pending,
)
from martwright.jobs.load import DEFAULT_OPTIONS, LoadOptions, LoadReport, load_files
from martwright.jobs.mart import merge_mart
from martwright.jobs.run_log import WriteMetrics, log_run
from martwright.warehouse.catalog import Warehouse
from martwright.warehouse.specs import MART

logger = logging.getLogger(__name__)

STEPS = (
    "raw_tables",
    "file_load_log",
    "sales_clean",
    "customers_clean",
    "sales_customers_mart",
)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. ``merges`` covers only this attempt, while ``written`` covers all attempts of the run."""

    load: LoadReport
    merges: Mapping[str, MergeReport]
    written: Mapping[str, WriteMetrics]

    @property
    def total_count(self) -> int:
        """The number of rows in the mart."""
        return self.written[MART.name].total_count


def run(
    warehouse: Warehouse,
    now: datetime | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    cleaning: CleanOptions = DEFAULT_CLEAN_OPTIONS,
    *,
    after_step: Callable[[str], None] = lambda step: logger.info(
        "finished with %s", step
    ),
) -> RunReport:
    """Run the pipeline from landed files to the mart. Downstream steps run even if there are no files to load.

    Args:
        now: Load and commit timestamp. Must be later than all previous runs, or equal to the last if it did not finish.
        after_step: Callback invoked with each of :data:`STEPS` once its output is written. Raising aborts the run.
    """
    last_finished_at = warehouse.run_log.last_run() or datetime.min
    last_committed_at = max(
        table.last_run() or datetime.min for table in warehouse.versioned_tables()
    )
    now = now or now_after(last_finished_at, last_committed_at)
    if now <= last_finished_at or now < last_committed_at:
        raise OutOfOrderRun(
            f"a run took place at {max(last_finished_at, last_committed_at)}, so none can at {now}"
        )
    if now == last_committed_at:
        # This run has already started merging, so defer newly landed files to the next run.
        options = replace(options, entities=())

    load_report = load_files(
        warehouse, now, options, before_logging=lambda: after_step("raw_tables")
    )
    after_step("file_load_log")

    merge_reports = {}
    for entity in cleaning.entities:
        if merge_report := merge_pending(warehouse, entity, now, cleaning):
            merge_reports[entity.clean_table] = merge_report
        after_step(entity.clean_table)

    if merge_report := merge_mart(warehouse, now):
        merge_reports[MART.name] = merge_report
    after_step(MART.name)
    return RunReport(load_report, merge_reports, log_run(warehouse, now))
