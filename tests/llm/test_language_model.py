"""Test the interpolated language model against a dictionary-based n-gram reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import plans, tasks
from martwright.llm.language_model import fit_mixture_weights, score_corpus
from tests.llm.support import (
    documents,
    lower_cased_words,
    random_words,
    with_clashing_columns,
)
from tests.support import values
from tests.test_lost_executors import simulate_executor_loss

TRAINING_FILTER = "doc_id % 5 != 0"


def ngrams_per_token(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [" begin"] * order + lower_cased_words(text) + [" end"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(order)]
        for i in range(order, len(tokens))
    ]


def brute_force_scores(rows, weights, order):
    train_ngrams = [
        ngram
        for doc_id, text in rows
        if doc_id is not None and doc_id % 5
        for ngrams in ngrams_per_token(text, order)
        for ngram in ngrams
    ]
    ngram_counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for doc_id, text in rows:
        n_known = base_score = score = 0
        for ngrams in ngrams_per_token(text, order):
            usable = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
            estimates = [
                1 / (vocab_size + 1),
                *(ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in usable),
            ]
            mixture = weights[len(usable), context_counts[usable[-1][:-1]].bit_length()]
            score += math.log10(
                sum(weight * estimate for weight, estimate in zip(mixture, estimates))
            )
            base_score += math.log10(
                (ngram_counts[ngrams[0]] + 0.1)
                / (total_tokens + 0.1 * (vocab_size + 1))
            )
            n_known += ngram_counts[ngrams[0]] > 0
        yield -1 if doc_id is None else doc_id, len(
            lower_cased_words(text)
        ) + 1, n_known, base_score, score


def generate_markov_text(rng, length):
    """Generate second-order Markov text in which most words are determined by the previous two."""
    word_ids = [rng.randrange(12), rng.randrange(12)]
    while len(word_ids) < length:
        word_ids.append(
            sum(word_ids[-2:]) % 12 if rng.random() < 0.8 else rng.randrange(12)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force(spark, order):
    rng = random.Random(order)
    rows = [
        (
            n,
            generate_markov_text(rng, rng.randrange(80))
            + " "
            + " ".join(random_words(rng, 5, 300)),
        )
        for n in range(120)
    ]
    rows += [
        rows[1],
        (None, "w1 w2"),
        (201, None),
        (205, ""),
        (206, "É é\tE"),
        (207, generate_markov_text(rng, 40_000)),
    ]
    result = score_corpus(
        with_clashing_columns(documents(spark, rows)), F.expr(TRAINING_FILTER), order
    )
    actual = values(
        result.scores.fillna(-1), "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    np.testing.assert_allclose(
        actual, sorted(brute_force_scores(rows, result.weights, order)), rtol=1e-10
    )
    # Only estimates with an observed context get weight, so each conditional distribution sums to one.
    for n_usable in range(order + 1):
        np.testing.assert_allclose(
            result.weights[n_usable, :, : n_usable + 1].sum(axis=1), 1
        )


def test_held_out_scores_approximate_source_entropy(spark):
    rng = random.Random(0)
    scores_df = score_corpus(
        documents(spark, [(n, generate_markov_text(rng, 200)) for n in range(250)]),
        F.expr(TRAINING_FILTER),
    ).scores
    score_per_token = (
        scores_df.filter("NOT training")
        .select(F.sum("score") / F.sum("n_tokens"))
        .first()[0]
    )
    p_high, p_low = 0.8 + 0.2 / 12, 0.2 / 12
    assert score_per_token == pytest.approx(
        p_high * math.log10(p_high) + 11 * p_low * math.log10(p_low), abs=0.05
    )


def test_scoring_tolerates_loss_of_all_executors_after_each_step(spark, monkeypatch):
    original_write = tasks._written

    def write_with_executor_loss(df, folder):
        written_df = original_write(df, folder)
        simulate_executor_loss(spark)
        return written_df

    monkeypatch.setattr(tasks, "_written", write_with_executor_loss)
    rows = [
        (doc_id, generate_markov_text(random.Random(doc_id), 30))
        for doc_id in range(40)
    ]
    result = score_corpus(documents(spark, rows), F.expr(TRAINING_FILTER), 2)
    actual = values(
        result.scores, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    np.testing.assert_allclose(
        actual, sorted(brute_force_scores(rows, result.weights, 2)), rtol=1e-10
    )


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.5, 0.0], [0.5, 0.2], [0.0, 0.8]])
    assert fit_mixture_weights(components, components @ [3e5, 7e5]) == pytest.approx(
        [0.3, 0.7], abs=1e-4
    )


@pytest.mark.parametrize("rows", [[], [(5, "nothing to learn from")]])
def test_scores_are_zero_without_training_documents(spark, rows):
    scores_df = score_corpus(documents(spark, rows), F.expr(TRAINING_FILTER), 2).scores
    assert values(scores_df, "n_known", "base_score", "score") == [(0, 0, 0)] * len(
        rows
    )


def test_plan_outperforms_baseline_on_held_out_documents(spark, data_dir):
    scores_df = plans.language_model_scores(spark, str(data_dir / "sf0.01"))
    held_out, training = (
        scores_df.groupBy("held_out", "train_tokens")
        .sum()
        .orderBy(F.desc("held_out"))
        .collect()
    )
    assert held_out["sum(score)"] > held_out["sum(base_score)"]
    assert (
        training.train_tokens == training["sum(n_tokens)"] == training["sum(n_known)"]
    )
