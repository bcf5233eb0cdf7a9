"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from martwright.llm import plans, plans_sql
from martwright.llm.jaccard_join import (
    SimilarityOptions,
    drop_near_duplicates,
    find_similarity_groups,
)
from tests.llm.support import (
    assert_matches_sql,
    documents,
    lower_cased_words,
    random_words,
    with_clashing_columns,
)
from tests.support import values


def brute_force_clusters(rows, similarity):
    width, shingle_sets = similarity.shingle_words, []
    for _, text in rows:
        tokens = lower_cased_words(text)
        shingle_sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
            }
            if tokens
            else set()
        )
    labels, degrees = list(range(len(rows))), Counter()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and Fraction(len(left & right), len(left | right))
            >= Fraction(str(similarity.threshold))
        ):
            degrees.update((a, b))
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, labels)
            if label == labels[i] and other_id is not None
        ]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), degrees[i]


def generate_near_duplicates(seed, count, vocab_size):
    """Generate texts by applying small edits to earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, length, vocab_size) for length in (2, 8, 20, 40, 90, 250)
    ]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(text) + 1)
            text[start : start + rng.randrange(3)] = random_words(
                rng, rng.randrange(3), vocab_size
            )
        texts.append(text)
    return list(zip(rng.sample(range(-count, count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("similarity", "vocabulary"),
    [(SimilarityOptions(3, 0.9), 900), (SimilarityOptions(1, 0.6, 4, 16), 60)],
)
def test_groups_and_edge_counts_match_brute_force(spark, similarity, vocabulary):
    rows = generate_near_duplicates(1, 160, vocabulary)
    rows += [
        *rows[:4],
        (None, rows[9][1]),
        (None, "by itself"),
        (900, None),
        (901, " \n"),
        (902, " \n"),
    ]
    rows += [(903, "Hi THERE"), (904, "hi\tthere"), (905, "hi"), (906, "É"), (907, "é")]
    actual = find_similarity_groups(
        with_clashing_columns(documents(spark, rows)), similarity
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_clusters(rows, similarity)
    )


def test_threshold_is_inclusive_for_very_long_texts(spark):
    tokens = [f"w{i}" for i in range(100_000)]
    rows = [(1, tokens), (2, tokens[:90_000]), (3, tokens[10_001:])]
    groups_df = find_similarity_groups(
        documents(spark, [(doc_id, " ".join(text)) for doc_id, text in rows]),
        SimilarityOptions(1, 0.9),
    )
    assert values(groups_df, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_keeps_one_document_per_group_when_buckets_span_many_blocks(spark, as_if_large):
    similarity = SimilarityOptions(2, 0.8, block_size=4)
    rows = [*generate_near_duplicates(2, 150, 900), (900, None), (901, None)]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, *rows[:20], (None, rows[3][1])])
    )
    deduped_df = drop_near_duplicates(docs_df, similarity)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == sorted(
        {min_id for _, _, min_id, _ in brute_force_clusters(rows, similarity)}
    )


def test_empty_input_produces_no_groups(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []


def test_plan_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert_matches_sql(
        plans.jaccard_groups(spark, str(folder)), folder, plans_sql.JACCARD_GROUPS
    )
