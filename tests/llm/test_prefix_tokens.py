"""Test prefix token counts against encoding each prefix with the reference tokenizer."""

import json

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import plans
from martwright.llm.prefix_tokens import (
    PRETOKENIZER_PATTERN,
    UNSTABLE_UNICODE_BLOCKS,
    PrefixTokenCounter,
    prefix_token_count,
    text_token_count,
    truncate_to_tokens,
    with_prefix_tokens,
)
from martwright.llm.vocabularies import MemoCache, read_tokenizer
from tests.llm.support import documents, with_clashing_columns
from tests.support import values

FRAGMENTS = [
    *"aeilnrstv'0 \n\t.=é漢😀\xa0\x1c\x85",
    "  ",
    "ing",
    " the",
    "'ll",
    "<|endoftext|>",
    "<|",
    "-" * 7,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(plans.COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def counter():
    return PrefixTokenCounter(
        json.loads(read_tokenizer(plans.COUNTING_TOKENIZER))["model"]["merges"],
        ["<|endoftext|>"],
    )


def count_tokens(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=600, deadline=None)
@given(
    st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        st.text(max_size=20),
    )
)
@example("=" * 200 + "a" * 150 + " " * 70 + "\n\nwe're telecommunications")
def test_prefix_counts_match_reference_tokenizer(library, counter, text):
    assert counter.counts(text).tolist() == [
        count_tokens(library, text[:n]) for n in range(len(text) + 1)
    ]


def test_pretokenizer_matches_reference_on_supported_characters(library):
    text = "".join(
        f"a{c}1{c}!{c} {c}"
        for c in map(chr, range(0x2C00))
        if not UNSTABLE_UNICODE_BLOCKS.match(c)
    )
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [match.span() for match in PRETOKENIZER_PATTERN.finditer(text)] == expected


def test_persisted_counts_support_token_counting_and_truncation(
    spark, library, tmp_path
):
    texts = [
        None,
        "",
        "short",
        "An unbelievably overcomplicated internationalization.",
        "é漢😀 and\n\n more words",
    ]
    rows = [*enumerate(texts), (2, "short"), (None, "no id")]
    counts_df = with_prefix_tokens(
        with_clashing_columns(documents(spark, rows)), plans.COUNTING_TOKENIZER
    )
    counts_df.write.parquet(str(tmp_path / "counted"))
    expressions = text_token_count(), prefix_token_count(9), truncate_to_tokens(5)
    results = (
        spark.read.parquet(str(tmp_path / "counted"))
        .select("text", *expressions)
        .collect()
    )
    assert len(results) == len(rows)
    for text, total_count, prefix_count, truncated in results:
        assert (total_count, prefix_count) == (
            count_tokens(library, text),
            count_tokens(library, (text or "")[:9]),
        )
        assert truncated == (
            text
            and max(
                text[:n]
                for n in range(len(text) + 1)
                if count_tokens(library, text[:n]) <= 5
            )
        )


def test_handles_very_long_texts_and_empty_input(spark, library):
    texts = ["some words, " * 120_000, "ab" * 30_000]
    counts_df = with_prefix_tokens(
        documents(spark, enumerate(texts)), plans.COUNTING_TOKENIZER
    )
    expected = [
        (doc_id, count_tokens(library, text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        values(counts_df.withColumn("n", text_token_count()), "doc_id", "n") == expected
    )
    assert (
        with_prefix_tokens(documents(spark, []), plans.COUNTING_TOKENIZER).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_tokens(documents(spark, []), plans.PACKING_TOKENIZER)


def test_memo_cache_stays_within_capacity():
    cache = MemoCache(lambda key: 2 * key, 3)
    assert [cache[key] for key in range(10)] == list(range(0, 20, 2)) and len(
        cache
    ) <= 3


def test_plan_matches_reference_counts_on_sample_data(spark, data_dir, library):
    expected = []
    for row in pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist():
        n_tokens = count_tokens(library, row["text"])
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 1024)
        )
    counts_df = plans.token_counts(spark, str(data_dir / "sf0.001"))
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(
        expected
    )
