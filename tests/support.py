"""Builders for test rows and files. All people, addresses and sales are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martwright.entities import CUSTOMERS, SALES, Entity
from martwright.sources.uploads import UPLOADS
from martwright.warehouse.specs import LOAD_LOG, ROLE_MAP, TableSpec, raw_spec

Record = dict[str, Any]

EXPORTED_TABLES = (raw_spec(SALES), raw_spec(CUSTOMERS), UPLOADS, LOAD_LOG, ROLE_MAP)

# Disable automatic broadcast joins and partition coalescing so small tables get the same query plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(10,2)": pa.decimal128(10, 2),
    "DECIMAL(5,2)": pa.decimal128(5, 2),
}


def hour(offset: float | None) -> datetime | None:
    """Return the timestamp ``offset`` hours after 2025-01-01 00:00, or None if ``offset`` is None."""
    return None if offset is None else datetime(2025, 1, 1) + timedelta(hours=offset)


def sale(
    sale_id: int | None, version: float | None = 1, run: float = 1, **overrides: Any
) -> Record:
    """Build a valid raw sales row, last updated at hour ``version`` and loaded at hour ``run``."""
    row = {
        "sale_id": sale_id,
        "customer_id": 1,
        "product_id": 10,
        "store_id": 20,
        "sale_date": date(2024, 12, 1),
        "amount": 100,
        "discount_applied": 5,
        "region": "Europe",
        "data_source": "pos",
        "last_updated": hour(version),
        "file_name": "sales.csv",
        "load_time": hour(run),
    } | overrides
    return row | {
        name: Decimal(row[name])
        for name in ("amount", "discount_applied")
        if row[name] is not None
    }


def customer(
    customer_id: int | None, version: float | None = 1, run: float = 1, **overrides: Any
) -> Record:
    """Build a valid raw customer row, last updated at hour ``version`` and loaded at hour ``run``."""
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": "Stone",
        "email": f"person{customer_id}@example.invalid",
        "registration_date": date(2024, 1, 1),
        "country": "Freedonia",
        "last_updated": hour(version),
        "file_name": "customers.csv",
        "load_time": hour(run),
    } | overrides


def make_arrow_table(spec: TableSpec, rows: Iterable[Record]) -> pa.Table:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[sql_type])
            for name, sql_type in spec.stored_columns.items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def raw(spark: SparkSession, entity: Entity, rows: Iterable[Record]) -> DataFrame:
    return make_df(spark, raw_spec(entity), rows)


def to_csv_line(entity: Entity, row: Record) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in entity.columns
    )


def csv_text(entity: Entity, *lines: Record | str) -> str:
    """Build CSV text with a header followed by the given rows or literal lines."""
    body = (
        line if isinstance(line, str) else to_csv_line(entity, line) for line in lines
    )
    return "".join(f"{line}\n" for line in (",".join(entity.columns), *body))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values. Nulls sort first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def to_multiset(table: pa.Table) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(export_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of an export."""
    with duckdb.connect() as connection:
        for spec in EXPORTED_TABLES:
            connection.read_parquet(
                str(export_dir / f"{spec.name}.parquet")
            ).create_view(spec.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, export_dir: Path, sql: str) -> None:
    sql_result = run_sql(export_dir, sql)
    assert result.columns == sql_result.column_names, (
        result.columns,
        sql_result.column_names,
    )
    actual = to_multiset(result.toArrow())
    expected = to_multiset(sql_result)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
