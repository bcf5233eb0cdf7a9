"""Exact corpus-wide counts for the n-grams of every document.

A join with one row per word would shuffle many times the size of the corpus. Instead, documents are grouped into
blocks. Each block pre-aggregates its n-grams and sends the partial counts to shards partitioned by hash range. A shard
sums them and returns the totals in request order, so the n-grams need not be shuffled back. Each block sends an n-gram
only once, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    lengths_to_offsets,
    changes,
    pack_binary,
    flags_to_offsets,
    to_list_array,
    unpack_binary,
    combine_chunks,
)
from martwright.llm.tasks import Materializer, map_text_batches
from martwright.llm.words import TokenizedTexts
from martwright.session import get_shuffle_partitions

NGRAMS_PER_SHARD = 500_000
# Totals are shuffled as one byte each. The few that reach this value are also sent in full in ``large_totals``.
OVERFLOW_COUNT = 255


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents: non-text ``columns``, per-document word ``counts`` and the hashes of all ``words``."""

    columns: pa.RecordBatch
    counts: np.ndarray
    words: np.ndarray


# Returns a block's distinct n-gram hashes in ascending order and the partial count for each.
NgramCounter = Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]]


class BlockedCorpus:
    """ASCII-lowercased and tokenized ``docs.text``, materialized in blocks along with the non-text columns."""

    def __init__(self, docs: DataFrame, materialize: Materializer) -> None:
        columns_type = docs.drop("text").schema.simpleString()
        schema = f"columns ARRAY<{columns_type}>, counts ARRAY<BIGINT>, vocabulary BINARY, words BINARY"
        self._store = materialize
        self._blocks = materialize(
            map_text_batches(docs, _encode_block, schema).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        ngram_count = (
            self.documents().select(F.sum(F.col("n_words") + 1)).first()[0] or 0
        )
        self._shards = max(
            ngram_count // NGRAMS_PER_SHARD + 2,
            get_shuffle_partitions(docs.sparkSession),
        )

    def documents(self) -> DataFrame:
        """Return one row per document with its non-text columns and ``n_words``."""
        exploded_df = self._blocks.select(F.inline(F.arrays_zip("columns", "counts")))
        return exploded_df.select("columns.*", F.col("counts").alias("n_words"))

    def count(self, tally: NgramCounter) -> DataFrame:
        """Sum the ``tally`` counts across all blocks, for use by :meth:`map_blocks` and :func:`count_distinct_ngrams`."""
        partial_counts_df = self._blocks.mapInArrow(
            partial(_emit_partial_counts, tally=tally, shards=self._shards),
            "block BIGINT, shard BIGINT, ngrams BINARY, counts BINARY",
        )
        schema = "block BIGINT, shard BIGINT, totals BINARY, large_totals BINARY, distinct_in_shard BIGINT"
        return self._store(
            partial_counts_df.groupBy("shard").applyInArrow(
                _aggregate_shard_counts, schema
            )
        )

    def map_blocks(
        self,
        count_dfs: Sequence[DataFrame],
        func: Callable[[DocumentBlock, list[np.ndarray]], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the corpus-wide totals of its n-grams, one array per count DataFrame."""
        kinds = range(len(count_dfs))
        totals_df = reduce(
            DataFrame.union,
            (count_dfs[kind].withColumn("kind", F.lit(kind)) for kind in kinds),
        )

        def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
            block_totals = block_totals.sort_by("shard")
            row_kinds = block_totals["kind"].to_numpy()
            return pa.table(
                func(
                    _decode_block(block),
                    [_totals(block_totals.filter(row_kinds == kind)) for kind in kinds],
                )
            )

        return (
            self._blocks.groupBy("block")
            .cogroup(totals_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def count_distinct_ngrams(count_df: DataFrame) -> int:
    """Return the number of distinct n-grams with a positive total count."""
    return (
        count_df.select("shard", "distinct_in_shard")
        .distinct()
        .select(F.sum("distinct_in_shard"))
        .first()[0]
        or 0
    )


def _encode_block(docs: pa.RecordBatch) -> dict:
    words = TokenizedTexts(pc.ascii_lower(docs["text"]))
    encoded = pa.array(words.hashes()).dictionary_encode()
    return {
        "columns": to_list_array(
            docs.drop_columns("text").to_struct_array(), np.array([0, len(docs)])
        ),
        "counts": to_list_array(words.counts, np.array([0, len(docs)])),
        "vocabulary": pack_binary(
            encoded.dictionary.to_numpy(), [0, len(encoded.dictionary)]
        ),
        "words": pack_binary(encoded.indices.to_numpy(), [0, len(encoded)]),
    }


def _decode_block(row: pa.Table | pa.RecordBatch) -> DocumentBlock:
    vocabulary, _ = unpack_binary(row["vocabulary"], np.int64)
    word_indices, _ = unpack_binary(row["words"], np.int32)
    columns = pa.RecordBatch.from_struct_array(combine_chunks(row["columns"]).flatten())
    return DocumentBlock(
        columns,
        combine_chunks(row["counts"]).flatten().to_numpy(),
        vocabulary[word_indices],
    )


def _emit_partial_counts(
    batches: Iterator[pa.RecordBatch], tally: NgramCounter, shards: int
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        ngrams, counts = tally(_decode_block(row))
        shard_ids = (ngrams >> 1) // (2**63 // shards)
        offsets = flags_to_offsets(changes(shard_ids))
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]],
                "ngrams": pack_binary(ngrams, offsets),
                "counts": pack_binary(counts.astype(np.int32), offsets),
            }
        )


def _aggregate_shard_counts(partial_counts: pa.Table) -> pa.Table:
    ngrams, offsets = unpack_binary(partial_counts["ngrams"], np.int64)
    ngram_indices = pa.array(ngrams).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        ngram_indices, unpack_binary(partial_counts["counts"], np.int32)[0]
    ).astype(np.int64)
    aligned_totals = totals[ngram_indices]
    return pa.table(
        {
            "block": partial_counts["block"],
            "shard": partial_counts["shard"],
            "totals": pack_binary(
                np.minimum(aligned_totals, OVERFLOW_COUNT).astype(np.uint8), offsets
            ),
            "large_totals": pack_binary(
                aligned_totals[aligned_totals >= OVERFLOW_COUNT],
                lengths_to_offsets(aligned_totals >= OVERFLOW_COUNT)[offsets],
            ),
            "distinct_in_shard": np.full(len(partial_counts), np.count_nonzero(totals)),
        }
    )


def _totals(packed_totals: pa.Table) -> np.ndarray:
    totals = unpack_binary(packed_totals["totals"], np.uint8)[0].astype(np.int64)
    totals[totals == OVERFLOW_COUNT] = unpack_binary(
        packed_totals["large_totals"], np.int64
    )[0]
    return totals
