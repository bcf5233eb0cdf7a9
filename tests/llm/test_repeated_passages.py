"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import pytest

from martwright.llm import plans, plans_sql, repeated_passages
from martwright.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    random_words,
    with_clashing_columns,
    words,
)
from tests.support import values


def brute_force_remove_passages(rows, width):
    def iter_windows(text):
        return enumerate(zip(*(words(text)[offset:] for offset in range(width))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, window in iter_windows(text)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = tuple(
            word
            for index, word in enumerate(words(text))
            if index not in removed_indices
        )
        yield doc_id, len(words(text)), len(removed_indices), remaining_words


def assert_matches_brute_force(spark, rows, width):
    deduped_rows = remove_repeated_passages(documents(spark, rows), width).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text)))
        for row in deduped_rows
    )
    assert actual == Counter(brute_force_remove_passages(rows, width))


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 2000), (7, 3)])
def test_matches_brute_force_on_overlapping_texts(
    spark, as_if_large, monkeypatch, width, vocabulary
):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "STREAM_BYTES", 4000)
    rng = random.Random(width)
    rows = [
        (
            rng.randrange(-40, 40),
            " ".join(random_words(rng, rng.randrange(60), vocabulary)),
        )
        for _ in range(90)
    ]
    assert_matches_brute_force(
        spark, [*rows, *rows[:5], (None, rows[7][1]), (3, None), (4, "")], width
    )


def test_minimum_passage_length_is_exact_for_very_long_texts(spark):
    rng = random.Random(0)
    long_doc = random_words(rng, 30_000)
    long_word = "é" * 300_000
    excerpts = [
        long_doc[start : start + length]
        for start, length in [(0, 49), (7, 50), (30, 51), (29_900, 100), (60, 400)]
    ]
    texts = [
        long_doc,
        *(
            random_words(rng, 9) + excerpt + random_words(rng, 9)
            for excerpt in excerpts
        ),
    ]
    texts += [
        ["la"] * 500,
        ["la"] * 60,
        random_words(rng, 60) * 2,
        *[[*long_doc[500:530], long_word, *long_doc[:30]]] * 2,
    ]
    assert_matches_brute_force(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)], 50
    )


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ta  b\nc y\r\n"),
        (3, None),
        (4, "A b c"),
        (5, "a b c"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_repeated_passages(docs_df, 3)
    assert deduped_df.columns == [*docs_df.columns, "n_removed"]
    assert values(deduped_df, "doc_id", "text", "spans") == [
        (1, "a b c", "extra"),
        (2, " x\n\ty\r\n", "extra"),
        (3, None, "extra"),
        (4, "A b c", "extra"),
        (5, "", "extra"),
    ]
    occurrences = values(
        find_repeated_passages(docs_df, 3), "doc_id", "start", "length", "first_doc_id"
    )
    assert occurrences == [(1, 0, 3, 1), (2, 1, 3, 1), (5, 0, 3, 1)]


def test_empty_input_produces_empty_output(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_plan_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert_matches_sql(
        plans.substring_dedup(spark, str(folder)), folder, plans_sql.SUBSTRING_DEDUP
    )
