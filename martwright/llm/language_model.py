"""An n-gram language model with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of every order.
The weights are bucketed by the longest context seen in training and by its count, in powers of two. They are learned
by expectation-maximisation from leave-one-out counts: each training document in turn is removed from the counts and
predicted from the rest. No n-gram is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    lengths_to_offsets,
    combined,
    numbers,
    lengths_to_parent_indices,
    segment_sums,
)
from martwright.llm.corpus_counts import (
    DocumentBlock,
    BlockedCorpus,
    count_distinct_ngrams,
)
from martwright.llm.tasks import staging, stored

# Sentinel hashes for the beginning-of-text and end-of-text tokens.
BEGIN, END = 2, 3
BASE_SMOOTHING = 0.1

# Held-out events are counted by bucket and by their estimates, each quantized to a one-byte level.
LEVELS_PER_BIT = 2
LEVEL_OF_ZERO = 255
BUCKETS_PER_ORDER = 64
MAX_ORDER = 6
EM_MAX_ITERATIONS = 500
EM_TOLERANCE = 1e-6

SCORE_SCHEMA = "doc_id BIGINT, training BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"


class TrainingSize(NamedTuple):
    """The number of documents, tokens and distinct tokens in the training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores, with the training set size and the learned interpolation weights.

    ``weights[orders, bits]`` holds the weights of the uniform distribution and of each order from 1 up. ``orders`` is
    the number of orders whose context was seen in training, and ``bits`` is the bit length of the longest one's count.
    """

    scores: DataFrame
    size: TrainingSize
    weights: np.ndarray


def score_corpus(docs: DataFrame, is_training: Column, order: int = 3) -> ScoredCorpus:
    """Train on the documents for which ``is_training`` is true, then score every document.

    A text's tokens are its ASCII-lowercased words plus one end token. The scores have ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's log10 probability) and ``base_score``
    (the same under a unigram model with add-0.1 smoothing). Out-of-vocabulary words share one extra vocabulary entry.

    Every input row is counted and scored, including duplicates and rows with a null id. A null text is treated as
    empty and has only the end token. A null ``is_training`` is treated as false. Without training documents all scores
    are 0, and empty input returns no rows. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    is_training = F.coalesce(is_training, F.lit(False)).alias("training")
    with staging(docs.sparkSession) as stage:
        corpus = BlockedCorpus(
            docs.select(F.col("doc_id").cast("long"), is_training, "text"), stage
        )
        counts = [
            corpus.count(partial(_count_ngrams, order=length))
            for length in range(1, order + 1)
        ]
        n_docs, n_words = (
            corpus.documents()
            .filter("training")
            .select(F.count("*"), F.sum("n_words"))
            .first()
        )
        size = TrainingSize(
            n_docs, n_docs + (n_words or 0), count_distinct_ngrams(counts[0])
        )
        events = corpus.map_blocks(
            counts,
            partial(_count_held_out_events, size=size),
            "event BIGINT, times BIGINT",
        )
        weights = _learn_weights(events, order, size)
        scores = stored(
            corpus.map_blocks(
                counts, partial(_score_block, size=size, weights=weights), SCORE_SCHEMA
            )
        )
    return ScoredCorpus(
        scores, size, weights.reshape(order + 1, BUCKETS_PER_ORDER, order + 1)
    )


def _learn_weights(events: DataFrame, order: int, size: TrainingSize) -> np.ndarray:
    """Fit one row of weights per bucket. A bucket without events gets uniform weights over its usable orders."""
    usable_orders = np.repeat(np.tri(order + 1), BUCKETS_PER_ORDER, axis=0)
    weights = usable_orders / usable_orders.sum(axis=1, keepdims=True)

    def fit_bucket(bucket_events: pa.Table) -> pa.Table:
        event, counts, bucket = numbers(
            bucket_events.sort_by("event"), "event", "times", "bucket"
        )
        levels = (
            event[:, None] >> 8 * np.arange(bucket[0] // BUCKETS_PER_ORDER)
        ) & 0xFF
        estimates = np.where(
            levels == LEVEL_OF_ZERO, 0, 2.0 ** (-levels / LEVELS_PER_BIT)
        )
        mixture_weights = fit_mixture_weights(
            np.insert(estimates, 0, 1 / (size.vocabulary + 1), axis=1), counts
        )
        return pa.table({"bucket": bucket[:1], "weights": [mixture_weights]})

    # Quantization bounds the rows per bucket, and there are at most BUCKETS_PER_ORDER * (order + 1) buckets.
    event_counts = stored(events.groupBy("event").agg(F.sum("times").alias("times")))
    buckets = event_counts.withColumn(
        "bucket", F.shiftright("event", 8 * order)
    ).groupBy("bucket")
    for bucket, bucket_weights in buckets.applyInArrow(
        fit_bucket, "bucket BIGINT, weights ARRAY<DOUBLE>"
    ).collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a mixture weight per column by EM, maximising the likelihood of the rows weighted by ``counts``.

    Each column gets a pseudocount of one, so that no weight reaches zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(EM_MAX_ITERATIONS):
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return weights


def _hash_ngrams(block: DocumentBlock, order: int) -> Iterator[np.ndarray]:
    """For each length up to ``order``, yield the hashes of the n-grams ending at each token."""
    ngrams = tokens = np.insert(block.words, block.counts.cumsum(), END)
    yield tokens
    for _ in range(order - 1):
        ngrams = combined(_before(ngrams, block, BEGIN), tokens)
        yield ngrams


def _before(values: np.ndarray, block: DocumentBlock, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(block.counts + 1)[:-1]] = fill_value
    return shifted


def _training_mask(block: DocumentBlock) -> np.ndarray:
    return np.repeat(numbers(block.columns, "training")[0], block.counts + 1)


def _count_ngrams(block: DocumentBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    *_, hashes = _hash_ngrams(block, order)
    ngrams, ngram_indices = np.unique(hashes, return_inverse=True)
    return ngrams, np.bincount(
        ngram_indices[_training_mask(block)], minlength=len(ngrams)
    )


def _estimate_probabilities(
    block: DocumentBlock,
    counts: list[np.ndarray],
    n_docs: int,
    n_tokens: int | np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token's maximum-likelihood estimate per order, and its bucket.

    A context's count equals that of the shorter n-gram ending one token earlier, since every word has a next token.
    """
    context_counts = [
        np.broadcast_to(n_tokens, len(counts[0])),
        *(_before(count, block, n_docs) for count in counts[:-1]),
    ]
    bucket = np.zeros(len(counts[0]), np.int64)
    for order, context_count in enumerate(context_counts, 1):
        np.copyto(
            bucket,
            order * BUCKETS_PER_ORDER + np.frexp(context_count)[1],
            where=context_count > 0,
        )
    return [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ], bucket


def _count_held_out_events(
    block: DocumentBlock, totals: list[np.ndarray], size: TrainingSize
) -> dict:
    doc_indices = lengths_to_parent_indices(block.counts + 1)
    leave_one_out_counts = []
    for ngrams, total in zip(_hash_ngrams(block, len(totals)), totals):
        ngram_indices = np.unique(ngrams, return_inverse=True)[1]
        _, doc_ngram_indices, doc_ngram_counts = np.unique(
            doc_indices * len(total) + ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        leave_one_out_counts.append(
            total[ngram_indices] - doc_ngram_counts[doc_ngram_indices]
        )
    estimates, bucket = _estimate_probabilities(
        block,
        leave_one_out_counts,
        size.documents - 1,
        size.tokens - (block.counts + 1)[doc_indices],
    )
    is_training = _training_mask(block)
    events = bucket[is_training]
    for estimate in reversed(estimates):
        with np.errstate(divide="ignore"):
            levels = np.minimum(
                np.rint(-LEVELS_PER_BIT * np.log2(estimate[is_training])), LEVEL_OF_ZERO
            )
        events = events << 8 | levels.astype(np.int64)
    return dict(zip(("event", "times"), np.unique(events, return_counts=True)))


def _score_block(
    block: DocumentBlock,
    totals: list[np.ndarray],
    size: TrainingSize,
    weights: np.ndarray,
) -> dict:
    indices_by_order = (
        np.unique(ngrams, return_inverse=True)[1]
        for ngrams in _hash_ngrams(block, len(totals))
    )
    counts = [total[indices] for total, indices in zip(totals, indices_by_order)]
    estimates, bucket = _estimate_probabilities(
        block, counts, size.documents, size.tokens
    )
    mixture_probs = sum(
        weight[bucket] * estimate
        for weight, estimate in zip(weights.T, [1 / (size.vocabulary + 1), *estimates])
    )
    unigram_probs = (counts[0] + BASE_SMOOTHING) / (
        size.tokens + BASE_SMOOTHING * (size.vocabulary + 1)
    )
    offsets = lengths_to_offsets(block.counts + 1)
    return {
        "doc_id": block.columns["doc_id"],
        "training": block.columns["training"],
        "n_tokens": block.counts + 1,
        "n_known": segment_sums(counts[0] > 0, offsets),
        "base_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
        "score": np.add.reduceat(np.log10(mixture_probs), offsets[:-1]),
    }
