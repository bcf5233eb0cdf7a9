"""Test sequence packing with hand-computed swaps and a round trip from sequences back to token IDs."""

import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import packing, plans
from martwright.llm.packing import (
    TokenEncoder,
    best_two_fit,
    pack_pieces,
    build_sequences,
    tokenize_and_split,
)
from martwright.llm.vocabularies import read_tokenizer
from tests.llm.support import documents, table, with_clashing_columns
from tests.support import values

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's <|endoftext|> ΟΔΟΣ,\x0b漢\xa0字 12",
    "a'S!'s <|ENDOFTEXT|>.",
]
EDGE_CASE_TEXTS += ["x" * 900, "Word, " * 5000]


def expected_chunks(rows, tokenizer, capacity):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer))
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, tuple(ids[start : start + capacity])


def assert_contiguous(packed_df, capacity):
    for _, chunks in groupby(
        values(packed_df, "sequence_id", "offset", "length"), key=lambda chunk: chunk[0]
    ):
        next_offset = 0
        for _, offset, length in chunks:
            assert offset == next_offset
            next_offset += length
        assert next_offset <= capacity


def test_swap_uses_one_fewer_sequence_than_greedy_packing():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    assert [lengths[sequence].tolist() for sequence in best_two_fit(lengths, 10)] == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_packs_each_chunk_once_with_at_most_one_half_empty_sequence(lengths):
    sequences = best_two_fit(np.array(lengths), 20)
    sequence_lengths = [
        sum(lengths[index] for index in sequence) for sequence in sequences
    ]
    assert sorted(index for sequence in sequences for index in sequence) == list(
        range(len(lengths))
    )
    assert (
        max(sequence_lengths) <= 20
        and sum(length <= 10 for length in sequence_lengths) <= 1
    )


def test_cached_encoding_matches_reference_across_evictions(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 20)
    tokenizer_json = read_tokenizer(plans.PACKING_TOKENIZER)
    encoder = TokenEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    fragments = [
        *"abSTé'.,!1 \n\xa0İΣ",
        chr(0x301),
        chr(0x338),
        "'re",
        "<|endoftext|>",
        "<|",
        "=",
    ]
    for _ in range(30):
        texts = ["".join(rng.choice(fragments, rng.integers(30))) for _ in range(40)]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, lengths.cumsum()[:-1])
        ] == expected


@pytest.mark.parametrize(
    "tokenizer", [plans.PACKING_TOKENIZER, plans.COUNTING_TOKENIZER]
)
def test_sequences_round_trip_all_token_ids(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, "some text " * (n % 17)) for n in range(10, 200)),
        (11, "again"),
        (None, "?"),
    ]
    rows += rows[-20:]
    chunks_df = tokenize_and_split(
        with_clashing_columns(documents(spark, rows)), tokenizer, 0, 32
    )
    packed_df = pack_pieces(with_clashing_columns(chunks_df), 32, pool_size=100)
    assert_contiguous(packed_df, 32)
    actual = Counter()
    for row in build_sequences(packed_df).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        actual.update(
            zip(
                row.doc_ids,
                (
                    tuple(ids[start:end])
                    for start, end in pairwise([*row.offsets, len(ids)])
                ),
            )
        )
    assert actual == Counter(
        (doc_id, ids) for doc_id, _, ids in expected_chunks(rows, tokenizer, 32)
    )


def test_handles_invalid_chunk_lengths_and_empty_input(spark):
    packed_df = pack_pieces(
        table(spark, "length BIGINT", [(None,), (0,), (4,), (9,)]), 8
    )
    assert values(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (4, 0),
        (9, None),
    ]
    assert plans.packing_layout(documents(spark, [])).collect() == []


def test_plan_is_within_one_percent_of_minimum_sequence_count(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    expected = [
        (doc_id, start // 2048, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_chunks(
            zip(docs["doc_id"], docs["text"]), plans.PACKING_TOKENIZER, 2048
        )
    ]
    packed_df = plans.packed_pieces(spark, str(data_dir / "sf0.01"))
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert_contiguous(packed_df, 2048)
    assert (
        packed_df.select("sequence_id").distinct().count()
        <= 1.01 * sum(chunk[3] for chunk in expected) / 2048
    )
