"""Test the block-max index against dense inner products and the toxicity classifier on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from martwright.llm import plans
from martwright.llm.block_max import BlockMaxIndex
from martwright.llm.toxicity import (
    NON_WORD_PATTERN,
    TermIndexer,
    ToxicityModel,
    count_terms,
    fit_platt_scaling,
)
from tests.llm.support import documents, random_words, table, with_clashing_columns
from tests.support import values

# Fictional insults used as test data.
INSULTS = ["grumplewit", "snarfhead", "blörk"]


def make_labels_df(spark, rows):
    return table(spark, "doc_id BIGINT, toxic INT", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        random_words(rng, 60, 400)
        + rng.sample(INSULTS, rng.randint(1, 2)) * (n % 6 == 0)
        for n in range(300)
    ]
    shared_words = ["porcupine", *random_words(rng, 400, 400), INSULTS[0]]
    texts += [[*shared_words, f"version{i}"] for i in range(30)]
    rows = [
        *((doc_id, " ".join(text)) for doc_id, text in enumerate(texts)),
        (500, None),
        (None, "no id"),
    ]
    labels = [(doc_id, int(doc_id % 6 == 0 or doc_id >= 300)) for doc_id in range(330)]
    labels += [(500, 0), (None, 1), (1, None), (0, 1), (9999, 1)]
    return ToxicityModel.fit(
        with_clashing_columns(documents(spark, rows + rows[:9])),
        make_labels_df(spark, labels),
    )


def test_index_returns_top_inner_products_and_breaks_ties_by_lowest_id():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (900, 30)) * (rng.random((900, 30)) < 0.08) / 4
    index = BlockMaxIndex(*np.nonzero(dense), dense[dense > 0])
    for query_id, query in enumerate(dense[:150]):
        products = [
            (-product, i)
            for i, product in enumerate(dense @ query)
            if product and i != query_id
        ]
        ids, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 7, skip=query_id
        )
        assert list(zip(-scores, ids)) == sorted(products)[:7]


def test_index_is_exact_when_weights_span_orders_of_magnitude():
    rng = np.random.default_rng(0)
    doc_freqs = np.geomspace(0.001, 0.9, 200)
    dense = (
        rng.random((2000, 200)) * (rng.random((2000, 200)) < doc_freqs) / doc_freqs**2
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex(*np.nonzero(dense), dense[dense > 0])
    for query_id, query in enumerate(dense[:200]):
        _, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 15, skip=query_id
        )
        assert scores == pytest.approx(
            np.sort(np.delete(dense @ query, query_id))[:-16:-1], rel=0, abs=1e-11
        )


def test_batch_search_is_exact_for_empty_short_and_long_queries():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 1000, (3000, 150)) * (
        rng.random((3000, 150)) < np.geomspace(0.001, 0.9, 150)
    )
    queries = rng.integers(1, 9, (100, 160)) * (
        rng.random((100, 160)) < rng.choice([0, 0.01, 0.1, 1], (100, 1))
    )
    index = BlockMaxIndex(*np.nonzero(dense), dense[dense > 0])
    skip_ids = (queries[:, :150] @ dense.T).argmax(axis=1)
    query_ids, terms = np.nonzero(queries)
    results = index.nearest_to_each(
        query_ids.searchsorted(np.arange(101)), terms, queries[queries > 0], 7, skip_ids
    )
    for query, skip_id, (ids, scores) in zip(
        queries[:, :150], skip_ids, results, strict=True
    ):
        products = [
            (-product, i)
            for i, product in enumerate(dense @ query)
            if product and i != skip_id
        ]
        assert list(zip(-scores, ids)) == sorted(products)[:7]


def test_term_ids_with_same_low_bits_do_not_collide():
    terms = 5 + (np.arange(3) << 16)
    index = BlockMaxIndex(
        np.array([0, 0, 0, 1]), terms[[0, 1, 2, 1]], np.array([1.0, 2, 4, 8])
    )
    results = [
        list(zip(*index.nearest(np.array([term]), np.ones(1), 2))) for term in terms
    ]
    assert results == [[(0, 1)], [(1, 8), (0, 2)], [(0, 4)]]


def test_finds_neighbours_when_products_underflow_float32():
    index = BlockMaxIndex(
        np.arange(4), np.array([0, 1, 1, 2]), np.array([1, 1e-30, 1e-30, 1])
    )
    ids, _ = index.nearest(np.array([0, 1]), np.array([1, 1e-30]), 4, skip=1)
    assert list(ids) == [0, 2]


def test_count_terms_matches_regex_tokenization_of_lowercased_unicode_text():
    # Synthetic texts made of random characters.
    rng = random.Random(0)
    alphabet = [*map(chr, range(128)), *"ÄßẞİΣж中٣½’—😀\u0301\u00a0\u0085\u212a" * 4]
    texts = pa.array(
        ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(500)]
    )[3:]
    expected = Counter(
        (text_id, term)
        for text_id, words in enumerate(
            pc.split_pattern_regex(pc.utf8_lower(texts), NON_WORD_PATTERN).to_pylist()
        )
        for word in filter(None, words)
        for term in (word, f"{word[:4]}*", f"{word[:5]}*")
    )
    counts, terms = count_terms(texts)
    for text_ids, term_ids, term_freqs in (
        counts,
        count_terms(texts, TermIndexer(terms))[0],
    ):
        assert (
            dict(zip(zip(text_ids, terms.take(term_ids).to_pylist()), term_freqs))
            == expected
        )


def test_count_terms_returns_lowercased_words_and_prefixes():
    counts, terms = count_terms(pa.array(["", "Größere,größere! ..."]))
    assert sorted(
        zip(counts.text, terms.take(counts.term).to_pylist(), counts.times)
    ) == [
        (1, "größ*", 2),
        (1, "größe*", 2),
        (1, "größere", 2),
    ]


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.uniform(-1, 1, 50_000)
    is_toxic = rng.random(50_000) < 1 / (1 + np.exp(1 - 3 * margins))
    assert fit_platt_scaling(margins, is_toxic) == pytest.approx((3, -1), abs=0.1)


def test_drops_documents_with_single_insult_and_keeps_clean_ones(spark, model):
    filler = " ".join(random_words(random.Random(1), 200_000, 400))
    toxic_rows = [
        (1, f"{filler} Snarfhead!"),
        (2, "you BLÖRK"),
        (3, "such grumplewits"),
    ]
    clean_rows = [
        (None, "w1"),
        (4, filler),
        (5, None),
        (6, ""),
        (7, "a porcupine"),
        (7, "a porcupine"),
    ]
    docs_df = with_clashing_columns(documents(spark, toxic_rows + clean_rows))
    clean_df = model.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns and values(clean_df, "doc_id") == [
        None,
        4,
        5,
        6,
        7,
        7,
    ]


def test_assess_returns_terms_and_nearest_neighbours(spark, model):
    (result,) = documents(spark, [(1, "w1 snarfhead")]).select(model.assess()).first()
    assert (
        result.score > 0.9
        and "snarfhead" in result.terms
        and len(result.neighbours) == 15
    )
    assert all(
        neighbour.toxic and neighbour.doc_id % 6 == 0 for neighbour in result.neighbours
    )
    assert result.neighbours[0].cosine == pytest.approx(1)


def test_assess_returns_neighbours_for_neutral_text(spark, model):
    (result,) = documents(spark, [(1, "w1 w2 w3")]).select(model.assess()).first()
    assert result.score < 0.5 and len(result.neighbours) == 15


def test_duplicate_of_training_example_with_unique_insult_is_toxic(spark):
    rng = random.Random(0)
    insults = dict.fromkeys(range(1, 10), INSULTS[0]) | {0: INSULTS[1]}
    rows = [
        (n, " ".join([*random_words(rng, 60, 400), insults.get(n, "")]))
        for n in range(80)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows),
        make_labels_df(spark, [(n, int(n in insults)) for n in range(80)]),
    )
    assert values(
        model.keep_clean(documents(spark, [(100, rows[0][1]), (101, rows[50][1])])),
        "doc_id",
    ) == [101]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_small_training_set_meets_per_language_recall_with_few_false_positives(
    spark, data_dir, size
):
    input_dir = str(data_dir / size)
    scores = plans.toxicity_scores(spark, input_dir).join(
        plans.table(spark, input_dir, "labels"), "doc_id"
    )
    scores = scores.join(
        plans.table(spark, input_dir, "documents").select("doc_id", "lang"), "doc_id"
    )
    scores = scores.toArrow().to_pandas()
    assert (scores[scores.toxic == 1].groupby("lang").predicted.mean() >= 0.75).all()
    assert (scores[scores.toxic == 0].groupby("held_out").predicted.sum() <= 1).all()


def test_scores_fall_back_to_prior_for_empty_or_single_class_training_data(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(8)])
    empty_model = ToxicityModel.fit(documents(spark, []), make_labels_df(spark, []))
    all_clean_model = ToxicityModel.fit(
        docs_df, make_labels_df(spark, [(doc_id, 0) for doc_id in range(8)])
    )
    scores = docs_df.select(
        empty_model.assess()["score"], all_clean_model.assess()["score"]
    ).first()
    assert tuple(scores) == pytest.approx((0.5, 0.1), abs=0.01)
    assert all_clean_model.keep_clean(documents(spark, [])).collect() == []


def test_toxicity_plan_meets_precision_and_recall_on_held_out_documents(
    spark, data_dir
):
    input_dir = str(data_dir / "sf0.1")
    scores = (
        plans.toxicity_scores(spark, input_dir)
        .join(plans.table(spark, input_dir, "labels"), "doc_id")
        .where("held_out")
    )
    true_positives, n_predicted, n_toxic = scores.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives >= 0.95 * n_predicted and true_positives >= 0.9 * n_toxic
    # One in sixteen toxic documents contains none of the terms that identify the others.
    assert true_positives >= 0.95 * scores.where("toxic = 1 AND terms != ''").count()
    assert (
        scores.select(F.col("nearest_example").alias("doc_id"))
        .where(plans.held_out(5))
        .isEmpty()
    )
