"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_multiset

# Column names the operators use internally. Extra input columns with these names must not affect results.
CLASHING_COLUMN_NAMES = """row key size source_size target copies origin weight position range anchors spans cut n_words row_key
    set_id block shard first score toxic training family serial length piece host page template vector pivot rank
    _salt""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with two partitions."""
    columns = StructType.fromDDL(schema).names
    rows = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows) if rows else [], schema
    ).repartition(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit("a"), F.lit(1))}
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_cased_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def assert_matches_sql(result_df: DataFrame, folder: Path, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
