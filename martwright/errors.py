"""Exceptions raised by warehouse operations."""

from __future__ import annotations


class WarehouseError(Exception):
    """Base class for errors that abort a job but leave the tables usable."""


class MalformedFilesError(WarehouseError):
    """Raised when a fail-fast load encounters a malformed line."""


class HistoryUnavailableError(WarehouseError):
    """Raised when the requested table version never existed or has expired."""


class OutOfOrderRun(WarehouseError):
    """Raised when a run's timestamp is not later than that of the last committed run."""


class TableExistsError(WarehouseError):
    """Raised when a target table already exists and must not be overwritten."""


class TableNotFoundError(WarehouseError):
    """Raised when a required source table does not exist."""


class RequiredColumnMissing(WarehouseError):
    """Raised when a strict merge would write a null to a required column."""

    def __init__(self, table: str, change_rows: int, violating_rows: int):
        super().__init__(
            f"{violating_rows} of {change_rows} changes to {table} lack a required column"
        )
        self.change_rows = change_rows
        self.violating_rows = violating_rows
