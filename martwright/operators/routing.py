"""Routing of input files to target tables, based on the file name and the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.file_names import CSV_SUFFIX, is_discovered, target_table
from martwright.operators.joins import lookup_join


def get_latest_log_entries(load_log: DataFrame) -> DataFrame:
    """Return one row per ``file_name``, with its latest load time as ``logged_at``."""
    return load_log.groupBy("file_name").agg(F.max("load_time").alias("logged_at"))


def route_files(
    files: DataFrame, load_log: DataFrame, suffix: str = CSV_SUFFIX
) -> DataFrame:
    """Add ``target_table``, ``logged_at`` and the first matching ``status``:

    * ``ignored``: the file is in a subfolder or lacks the suffix.
    * ``unrouted``: the file name matches neither sales nor customers.
    * ``already_loaded``: the load log contains this exact file name.
    * ``pending``: the file is waiting to be loaded.
    """
    status = (
        F.when(~is_discovered(suffix), "ignored")
        .when(F.isnull("target_table"), "unrouted")
        .when(F.isnotnull("logged_at"), "already_loaded")
        .otherwise("pending")
    )
    routed = files.withColumn(
        "target_table", F.when(is_discovered(suffix), target_table())
    )
    return lookup_join(
        routed, get_latest_log_entries(load_log), ["file_name"], "left"
    ).withColumn("status", status)
