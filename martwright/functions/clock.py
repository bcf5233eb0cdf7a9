"""Timestamp helpers. All timestamps are naive UTC datetimes and are stored without a time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK = timedelta(microseconds=1)
UTC_NOW_SQL = "convert_timezone('UTC', localtimestamp())"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def now_after(*previous_times: datetime | None) -> datetime:
    """Return the current time, advanced past all ``previous_times`` if needed to tolerate clock skew."""
    return max([utc_now(), *(ts + TICK for ts in previous_times if ts is not None)])


def timestamp(ts: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal that is independent of the session and system time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def run_id(run_time: datetime) -> str:
    """Return the partition name for the run at ``run_time``. Names sort chronologically."""
    return run_time.isoformat(timespec="microseconds").replace("-", "").replace(":", "")


def run_id_column(col_name: str) -> Column:
    """Compute :func:`run_id` for a timestamp column, using its string form to avoid time zone conversion."""
    compact_ts = F.translate(F.col(col_name).cast("string"), " -:", "T")
    return F.concat(
        F.substring(compact_ts, 1, 15),
        F.lit("."),
        F.rpad(F.substring(compact_ts, 17, 6), 6, "0"),
    )
