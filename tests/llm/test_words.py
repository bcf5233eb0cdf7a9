"""Tests for tokenizing and hashing words within tasks, and for splitting shards into tiles."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.arrays import iter_chunk_slices
from martwright.llm.tasks import sample_by_hash, probe_shards, staging
from martwright.llm.words import TokenizedTexts
from martwright.sources.storage import exists
from tests.llm.support import words
from tests.support import values

FRAGMENTS = [
    "a",
    "b",
    "é",
    "\0",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    "abcdefgh",
    "x" * 39,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    tokens = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert tokens.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, tokens.hashes())))
        == len(set(expected))
        == len(set(tokens.hashes()))
    )
    assert tokens.phrases(tokens.bounds[:-1], tokens.counts).to_pylist() == [
        " ".join(words(text)) for text in texts
    ]
    assert tokens.without(np.zeros(len(expected), bool)).to_pylist() == texts


def test_chunks_cover_all_rows_and_end_after_long_text():
    assert list(iter_chunk_slices(pa.array(["aa", "", "b" * 50, "c", "d"]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_splits_skewed_shard_into_small_tiles_covering_each_pair_once(
    spark, as_if_large
):
    df = spark.range(200).selectExpr("id", "IF(id < 180, 0, id % 3) AS shard")

    def measure_tile(entries, probes):
        return {
            "pairs": [len(entries) * len(probes)],
            "largest": [max(len(entries), len(probes))],
        }

    loads = {"entry_load": F.lit(1 / 30), "probe_load": F.lit(1 / 30)}
    tiles = values(
        probe_shards(df, df, measure_tile, "pairs BIGINT, largest BIGINT", **loads),
        "pairs",
        "largest",
    )
    assert sum(pairs for pairs, _ in tiles) == 187**2 + 7**2 + 6**2
    assert max(largest for _, largest in tiles) < 50


def test_staged_tables_are_deleted_on_exit(spark):
    with staging(spark) as stage:
        staged_path = stage(spark.range(3)).inputFiles()[0]
        assert exists(spark, staged_path)
    assert not exists(spark, staged_path)


def test_hash_sample_has_requested_size_and_is_subset_of_larger_sample(spark):
    small, large, full = (
        values(sample_by_hash(spark.range(3000), "id", n), "id")
        for n in (10, 200, 5000)
    )
    assert (len(small), len(large), len(full)) == (10, 200, 3000) and set(small) < set(
        large
    )
