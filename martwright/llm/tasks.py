"""Spark execution helpers: materialization, Arrow UDFs over text, and cogrouped searches in bounded-size tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import CHUNK_BYTES, iter_chunk_slices, combine_chunks
from martwright.llm.words import sanitize_text
from martwright.operators.joins import lookup_join
from martwright.session import new_scratch_path, session_defaults, make_unique_name
from martwright.sources.storage import working_folder

Data = TypeVar("Data")
Built = TypeVar("Built")
Materializer = Callable[[DataFrame], DataFrame]

# Clean up shuffle files once a step is written, so they don't fill the executors' disks.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# A single row can be several megabytes, so the writer must check its buffer size from the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage, so the result survives executor loss."""
    return _written(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` for large intermediate tables, which are deleted on exit."""
    with working_folder(spark) as folder:
        yield lambda rows: _written(rows, f"{folder}/{make_unique_name('step')}")


def _written(rows: DataFrame, folder: str) -> DataFrame:
    with session_defaults(rows.sparkSession, RELEASE_SHUFFLES):
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest hashes of the unique ``key`` column.

    A pre-filter leaves only about ``2 * size`` rows to sort; a plain limit would collect ``size`` rows per partition.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 1)
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return rows.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(size)


def broadcast_with_worker_cache(
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast plain, bounded-size ``data`` and return a getter that caches ``build(data)`` on each worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["data"])
            del broadcast.value["data"]
        return broadcast.value["built"]

    return get_or_build


def text_function(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF over bounded-size chunks of text."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = combine_chunks(batch).flatten()
            for chunk in iter_chunk_slices(columns[0], chunk_bytes):
                yield func(*(column[chunk] for column in columns))

    return apply_in_chunks(F.struct(sanitize_text(text), *extra_cols))


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``func``, which returns a dict of columns, over batches of ``rows`` with a bounded amount of ``text``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]))

    return rows.withColumn("text", sanitize_text("text")).mapInArrow(
        apply_in_chunks, schema
    )


def probe_shards(
    entries: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], dict],
    schema: str,
    *,
    entry_load: Column,
    probe_load: Column,
) -> DataFrame:
    """Apply ``search`` so that it sees every (entry, probe) pair within a ``shard`` exactly once.

    A row's load is the fraction of one call's capacity that it uses. Oversized shards are salted: entries are split
    into parts and probes into lanes, and each (part, lane) pair is searched as one tile. Both inputs are read twice.
    """
    loads = entries.select(
        "shard", entry_load.alias("entries"), F.lit(0.0).alias("probes")
    )
    loads = loads.union(probes.select("shard", F.lit(0.0), probe_load))
    grid = loads.groupBy("shard").agg(
        F.ceil(F.sum("entries")).alias("parts"), F.ceil(F.sum("probes")).alias("lanes")
    )
    grid = stored(grid.filter("parts > 0 AND lanes > 0"))

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return lookup_join(rows, grid, ["shard"]).select(
            *(F.col(name).alias(name) for name in rows.columns),
            F.pmod(F.xxhash64(*rows.columns), f"{salt_col}s").alias(salt_col),
            F.explode(F.expr(f"sequence(0L, {replica_col}s - 1)")).alias(replica_col),
        )

    def search_tile(tile_entries: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return pa.table(
            search(tile_entries, tile_probes)
            if len(tile_entries) and len(tile_probes)
            else {}
        )

    grouped_entries = assign_tiles(entries, "part", "lane").groupBy(
        "shard", "part", "lane"
    )
    grouped_probes = assign_tiles(probes, "lane", "part").groupBy(
        "shard", "part", "lane"
    )
    return grouped_entries.cogroup(grouped_probes).applyInArrow(search_tile, schema)
