"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Texts are TF-IDF vectors over the examples' full vocabulary. Each term is also weighted by its smoothed toxic rate, so
that neighbours match on tone rather than topic. No weight is zero, so weak evidence decides when there is nothing
stronger. A block-max index finds the exact top-k examples by cosine similarity. Each neighbour's vote is weighted by
similarity divided by distance, so a duplicate of an example gets that example's label.

The model is calibrated on leave-one-out votes. These determine the Platt scaling that maps a vote margin to a
probability, and the density penalty (``dilution``): some label sets flag a single insult, others only a high density.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    lengths_to_offsets,
    changes,
    iter_chunk_slices,
    list_lengths,
    numbers,
    lengths_to_parent_indices,
    pack_binary,
    ranges,
    release_memory,
    flags_to_offsets,
    to_list_array,
    to_struct,
    unpack_binary,
    combine_chunks,
)
from martwright.llm.block_max import BlockMaxIndex, EncodedVectors
from martwright.llm.tasks import (
    Materializer,
    sample_by_hash,
    map_text_batches,
    broadcast_with_worker_cache,
    staging,
    text_function,
)
from martwright.llm.words import TokenizedTexts, row_key, hash_shingles, sanitize_text

NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# Word prefixes of these lengths are also terms, which matches inflected forms in any language.
STEM_LENGTHS = (4, 5)
# Pseudo-count for smoothing a term's toxic rate towards the overall rate.
PRIOR_EXAMPLES = 1
# Exponent on a term's toxic rate, so that one clear insult outweighs hundreds of surrounding neutral terms.
SHARPNESS = 8
# Epsilon added to each neighbour's distance. It exceeds the rounding error of the float32 vectors.
MIN_DISTANCE = 1e-6
FAMILY_SHINGLE_WORDS = 5
# Candidate exponents for penalizing a neighbour whose term density differs from the query's.
SHRINKAGE_GRID = (0, 1, 4, 16)
NEWTON_ITERATIONS = 50
# Chunk size for hashing a vocabulary.
HASH_CHUNK_BYTES = 1 << 19
# Text chunk size for tasks that hold the index in memory.
VOTE_CHUNK_BYTES = 1 << 21
VOTE_SCHEMA = """margin DOUBLE, terms ARRAY<STRING>,
    neighbours ARRAY<STRUCT<doc_id: BIGINT, toxic: BOOLEAN, cosine: DOUBLE>>"""

_voting_udf = partial(text_function, chunk_bytes=VOTE_CHUNK_BYTES)


class TermCounts(NamedTuple):
    """Term frequencies (``times``) per text index and term id, in COO format and sorted by text."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


class TermIndexer:
    """Maps words to indices in the distinct ``terms`` by hash. Lookup cost barely grows with vocabulary size."""

    def __init__(self, terms: pa.Array) -> None:
        hashes = np.empty(len(terms), np.int64)
        for chunk in iter_chunk_slices(terms, HASH_CHUNK_BYTES):
            hashes[chunk] = _hashes(terms[chunk])
        order = np.argsort(hashes)
        self.terms = terms
        self._hashes = np.append(hashes[order], np.iinfo(np.int64).max)
        self._places = np.append(order, len(terms)).astype(np.int32)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's term id, or ``len(terms)`` for an out-of-vocabulary word."""
        hashes, inverse = np.unique(_hashes(words), return_inverse=True)
        positions = self._hashes.searchsorted(hashes)
        return np.where(
            self._hashes[positions] == hashes, self._places[positions], len(self.terms)
        )[inverse]


class _Vocabulary:
    """The training ``terms``, their total (``examples``) and ``toxic`` example counts, and the overall toxic rate."""

    def __init__(self, data: tuple[bytes, float]) -> None:
        """Load from Parquet-encoded term statistics and the overall toxic rate."""
        term_stats = _from_parquet_bytes(data[0])
        self.toxic_share = data[1]
        self.terms = combine_chunks(term_stats["term"])
        self.numbers = TermIndexer(self.terms)
        self.examples, self.toxic, self.idf = numbers(
            term_stats, "examples", "toxic", "idf"
        )
        self.weights = self.idf * self.shares(self.examples, self.toxic) ** SHARPNESS

    def shares(self, examples: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Return smoothed toxic rates for the given per-term example counts."""
        return (toxic + PRIOR_EXAMPLES * self.toxic_share) / (examples + PRIOR_EXAMPLES)


class _SparseVectors(NamedTuple):
    """L2-normalized vectors in CSR format, with each text's density (unnormalized squared norm per word)."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    densities: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN toxicity classifier and its calibration parameters."""

    voters: Callable[[], _KnnClassifier]
    dilution: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        k: int = 15,
        max_examples: int = 50_000,
    ) -> ToxicityModel:
        """Fit on the documents that have a ``toxic`` value of 0 or 1 in ``labels``, joined on ``doc_id``.

        The examples and all their terms are broadcast, so at most ``max_examples`` are sampled, by id hash. Document
        frequencies are computed over all documents. Null ids and labels are ignored, and an id with both labels is
        toxic. With no examples every score is 0.5; with a single class it is the smoothed toxic rate.
        """
        spark = docs.sparkSession
        with staging(spark) as stage:
            examples = _select_examples(docs, labels, max_examples, stage)
            ids, toxic = numbers(
                examples.select("doc_id", "toxic").toArrow().sort_by("doc_id"),
                "doc_id",
                "toxic",
            )
            vocabulary = _compute_term_statistics(docs, examples, stage), (
                toxic.sum() + 1
            ) / (len(toxic) + 2)
            data = vocabulary, ids, toxic, _count_example_terms(examples, vocabulary)
            get_classifier = broadcast_with_worker_cache(
                spark,
                data,
                lambda args: _KnnClassifier(_Vocabulary(args[0]), *args[1:], k),
            )
            loo_margins = _voting_udf(
                lambda *args: get_classifier().left_out(*args),
                "ARRAY<DOUBLE>",
                "text",
                F.col("doc_id"),
            )
            margins = (
                examples.select("doc_id", loo_margins.alias("margins"))
                .toArrow()
                .sort_by("doc_id")["margins"]
            )
        margins = pc.list_flatten(margins).to_numpy().reshape(-1, len(SHRINKAGE_GRID))
        return cls(get_classifier, *_fit_calibration(margins, toxic))

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the ``score`` in [0, 1], the mostly toxic ``terms`` and the nearest ``neighbours``.

        All terms contribute to the score, including unlisted ones. It depends only on the full text, so duplicate rows
        score the same and column names cannot collide. Neighbour ties go to the smaller id. A text that is null, empty
        or shares no word or stem with any example has no neighbours and gets the score of a zero margin.
        """
        get_classifier = self.voters
        dilution = self.dilution
        slope = self.slope
        intercept = self.intercept

        def score_texts(texts: pa.Array) -> pa.StructArray:
            margin, terms, neighbours = get_classifier().vote(texts, dilution).flatten()
            return to_struct(
                score=_sigmoid(slope * margin.to_numpy() + intercept),
                terms=terms,
                neighbours=neighbours,
            )

        return _voting_udf(score_texts, VOTE_SCHEMA.replace("margin", "score"), text)

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self.assess()["score"] < threshold)


def fit_platt_scaling(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps them finite if the classes are separable."""
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    ridge = 1e-3
    for _ in range(NEWTON_ITERATIONS):
        scores = _sigmoid(features @ coefs)
        hessian = (features.T * scores * (1 - scores)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (scores - targets) + ridge * coefs)
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def count_terms(
    texts: pa.Array, indexer: TermIndexer | None = None
) -> tuple[TermCounts, pa.Array]:
    """Return counts and vocabulary for lowercased words and their stems, limited to ``indexer``'s terms if given."""
    text_indices, token_indices, tokens = _tokens(texts)
    stems = [
        pc.utf8_slice_codeunits(tokens, 0, size).dictionary_encode()
        for size in STEM_LENGTHS
    ]
    term_groups = [
        tokens,
        *(pc.binary_join_element_wise(stem.dictionary, "*", "") for stem in stems),
    ]
    all_terms = pa.concat_arrays(term_groups)
    if indexer is None:
        encoded = all_terms.dictionary_encode()
        vocabulary = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
    else:
        vocabulary = indexer.terms
        term_ids = indexer.of(all_terms)

    term_bits = len(vocabulary).bit_length()
    key_type = np.uint32 if len(texts) << term_bits <= 1 << 32 else np.int64
    word_ids, *stem_ids = np.split(
        term_ids.astype(key_type),
        lengths_to_offsets([len(group) for group in term_groups])[1:-1],
    )
    ids_by_token = np.stack(
        [
            word_ids,
            *(ids[stem.indices.to_numpy()] for ids, stem in zip(stem_ids, stems)),
        ]
    )
    keys = ids_by_token.take(token_indices, axis=1)
    keys |= text_indices.astype(key_type) << term_bits
    (keys := keys.ravel()).sort()
    offsets = flags_to_offsets(changes(keys))
    keys = keys[offsets[:-1]]
    in_vocabulary = keys & (1 << term_bits) - 1 < len(vocabulary)
    keys = keys[in_vocabulary].astype(np.int64)
    return (
        TermCounts(
            keys >> term_bits,
            keys & (1 << term_bits) - 1,
            np.diff(offsets)[in_vocabulary],
        ),
        vocabulary,
    )


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word. Joining them into one text first is cheaper than tokenizing each separately."""
    return TokenizedTexts(
        pc.binary_join(
            to_list_array(words.cast(pa.string()), lengths_to_offsets([len(words)])),
            " ",
        )
    ).hashes()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and token index of each occurrence, in no particular order, and the lowercased tokens."""
    raw, offsets = unpack_binary(texts, np.uint8)
    normalized = pack_binary(
        np.frombuffer(raw.tobytes().translate(BYTE_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )
    words = pc.ascii_split_whitespace(normalized.view(pa.string()))
    encoded = words.flatten().dictionary_encode()
    # Most words are ASCII alphanumeric and can skip the slow regex split.
    is_alnum = pc.ascii_is_alnum(encoded.dictionary)
    parts = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary.filter(pc.invert(is_alnum))), NON_WORD_PATTERN
    )
    non_empty = pc.not_equal(parts.flatten(), "")
    tokens = pa.concat_arrays(
        [encoded.dictionary.filter(is_alnum), parts.flatten().filter(non_empty)]
    )
    sizes = np.bincount(
        pc.list_parent_indices(parts).filter(non_empty).to_numpy(), minlength=len(parts)
    )
    sizes = np.append(np.ones(is_alnum.true_count, np.int64), sizes)

    is_alnum = is_alnum.to_numpy(zero_copy_only=False)
    positions = (
        np.where(is_alnum, is_alnum.cumsum(), is_alnum.sum() + (~is_alnum).cumsum()) - 1
    )
    starts = lengths_to_offsets(sizes).take(positions)
    sizes = sizes.take(positions)
    text_indices = lengths_to_parent_indices(list_lengths(words))
    word_ids = encoded.indices.to_numpy()
    is_single_token = (sizes == 1).take(word_ids)
    (split_indices,) = (~is_single_token).nonzero()
    counts = sizes.take(word_ids[split_indices])
    token_indices = np.append(
        starts.take(word_ids[is_single_token]),
        ranges(starts.take(word_ids[split_indices]), counts),
    )
    return (
        np.append(
            text_indices[is_single_token], text_indices[split_indices].repeat(counts)
        ),
        token_indices,
        tokens,
    )


def _select_examples(
    docs: DataFrame, labels: DataFrame, limit: int, stage: Materializer
) -> DataFrame:
    """Sample up to ``limit`` labelled texts, dropping (near-)duplicates, whose words would all look predictive."""
    doc_id = F.col("doc_id").cast("long")
    doc_labels = labels.select(doc_id, F.col("toxic").cast("boolean")).dropna()
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select(doc_id), "doc_id", "left_semi")
    )
    sample = stage(sample_by_hash(stage(doc_labels), "doc_id", limit))
    texts = docs.select(doc_id, "text").join(F.broadcast(sample), "doc_id")
    minhash = text_function(_min_shingle_hash, "BIGINT", "text")
    row_id = F.monotonically_increasing_id()
    texts = stage(
        texts.withColumns({"family": minhash, "row_key": row_key(), "serial": row_id})
    )
    one_per_id = texts.groupBy("doc_id", "toxic").agg(
        F.min_by(F.struct("family", "serial"), "row_key").alias("row")
    )
    deduplicated = one_per_id.groupBy("row.family", "toxic").agg(
        F.min_by("row.serial", "doc_id").alias("serial")
    )
    return texts.join(F.broadcast(stage(deduplicated.select("serial"))), "serial").drop(
        "serial", "row_key", "family"
    )


def _to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a table to compressed Parquet, to shrink the model broadcast that each executor stores on disk."""
    sink = pa.BufferOutputStream()
    encodings = {
        name: "DELTA_BYTE_ARRAY" if name == "term" else "BYTE_STREAM_SPLIT"
        for name in table.column_names
    }
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encodings
    )
    return sink.getvalue().to_pybytes()


def _from_parquet_bytes(data: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(data)).read(use_threads=False)


def _compute_term_statistics(
    docs: DataFrame, examples: DataFrame, stage: Materializer
) -> bytes:
    """Return term statistics as Parquet bytes. Frequent terms come first to keep a text's term ids close together."""
    stats = map_text_batches(
        examples, _count_term_labels, "term STRING, examples BIGINT, toxic BIGINT"
    )
    stats = stats.groupBy("term").agg(
        *(F.sum(name).cast("int").alias(name) for name in ("examples", "toxic"))
    )
    stats = (
        stage(stats)
        .toArrow()
        .sort_by([("examples", "descending"), ("term", "ascending")])
    )
    return _to_parquet_bytes(
        stats.append_column("idf", [_compute_idf(docs, stats.select(["term"]), stage)])
    )


def _compute_idf(docs: DataFrame, terms: pa.Table, stage: Materializer) -> np.ndarray:
    def load_indexer(data: bytes) -> TermIndexer:
        return TermIndexer(combine_chunks(_from_parquet_bytes(data)["term"]))

    get_indexer = broadcast_with_worker_cache(
        docs.sparkSession, _to_parquet_bytes(terms), load_indexer
    )

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(get_indexer().terms), np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                np.add.at(
                    doc_freqs,
                    count_terms(batch["text"][chunk], get_indexer())[0].term,
                    1,
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_doc_freqs, "term BIGINT, documents BIGINT"
    )
    totals = stage(
        partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    ).toArrow()
    term_ids, doc_freqs = numbers(totals, "term", "documents")
    idf = np.ones(len(terms))
    idf[term_ids] += np.log(docs.count() / doc_freqs)
    return idf


def _vectors(
    texts: pa.Array, vocabulary: _Vocabulary, held_out_labels: np.ndarray | None = None
) -> _SparseVectors:
    """Vectorize ``texts``. With ``held_out_labels``, each example is weighted using leave-one-out toxic rates."""
    return _build_weighted_vectors(
        count_terms(texts, vocabulary.numbers)[0],
        TokenizedTexts(texts).counts,
        vocabulary,
        held_out_labels,
    )


def _build_weighted_vectors(
    counts: TermCounts,
    lengths: np.ndarray,
    vocabulary: _Vocabulary,
    held_out_labels: np.ndarray | None = None,
) -> _SparseVectors:
    text_indices, term_ids, tf = counts
    if held_out_labels is None:
        term_weights = vocabulary.weights.take(term_ids)
    else:
        examples, toxic = (
            vocabulary.examples[term_ids] - 1,
            vocabulary.toxic[term_ids] - held_out_labels[text_indices],
        )
        text_indices, term_ids, tf, examples, toxic = [
            column[examples > 0]
            for column in (text_indices, term_ids, tf, examples, toxic)
        ]
        term_weights = (
            vocabulary.idf[term_ids] * vocabulary.shares(examples, toxic) ** SHARPNESS
        )
    weights = (1 + np.log(tf)) * term_weights
    squared_norms = np.bincount(text_indices, weights**2, len(lengths))
    offsets = text_indices.searchsorted(np.arange(len(lengths) + 1))
    return _SparseVectors(
        offsets,
        term_ids,
        weights / np.sqrt(squared_norms).take(text_indices),
        squared_norms / np.maximum(lengths, 1),
    )


def _count_example_terms(
    examples: DataFrame, vocabulary: tuple[bytes, float]
) -> list[tuple]:
    """Collect each chunk's ids, word counts, terms per example, distinct TF values and compressed term counts."""
    get_vocabulary = broadcast_with_worker_cache(
        examples.sparkSession, vocabulary, _Vocabulary
    )

    def encode(batch: pa.RecordBatch) -> dict:
        counts, _ = count_terms(batch["text"], get_vocabulary().numbers)
        deltas = np.diff(counts.term, prepend=0).astype(np.int32)
        return {
            "ids": [batch["doc_id"].to_numpy()],
            "lengths": [TokenizedTexts(batch["text"]).counts],
            "sizes": [np.bincount(counts.text, minlength=len(batch))],
            "levels": [np.flatnonzero(np.bincount(counts.times))],
            "counts": [
                _to_parquet_bytes(
                    pa.table({"gap": deltas, "times": counts.times.astype(np.int32)})
                )
            ],
        }

    schema = "ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, sizes ARRAY<BIGINT>, levels ARRAY<BIGINT>, counts BINARY"
    return [tuple(row) for row in map_text_batches(examples, encode, schema).collect()]


def _build_example_index(
    vocabulary: _Vocabulary, ids: np.ndarray, encoded_chunks: list[tuple]
) -> tuple[BlockMaxIndex, np.ndarray]:
    """Return the block-max index of the example vectors and their densities, both ordered by ``ids``.

    ``encoded_chunks`` is consumed in place, so a worker never holds both it and the full index in memory.
    """
    sizes, (lengths, squared_norms, norms), tf_values = (
        np.zeros(len(ids), np.int64),
        np.zeros((3, len(ids))),
        np.ones(1, int),
    )
    for chunk_ids, chunk_lengths, chunk_sizes, chunk_tf_values, _ in encoded_chunks:
        indices = ids.searchsorted(chunk_ids)
        sizes[indices], lengths[indices], tf_values = (
            chunk_sizes,
            chunk_lengths,
            np.union1d(tf_values, np.array(chunk_tf_values, int)),
        )
    tf_weights = 1 + np.log(tf_values)
    tf_to_code = tf_values.searchsorted(np.arange(tf_values[-1] + 1))

    def decode_weights(
        examples: np.ndarray, terms: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        weights = tf_weights.take(codes, mode="wrap")
        weights *= vocabulary.weights.take(terms, mode="wrap")
        weights /= norms.take(examples, mode="wrap")
        return weights.astype(np.float32)

    vectors = EncodedVectors(
        sizes, len(vocabulary.terms), len(tf_values), decode_weights
    )

    def add_chunk(indices: np.ndarray, counts: bytes) -> None:
        deltas, tf = numbers(_from_parquet_bytes(counts), "gap", "times")
        terms = deltas.cumsum()
        codes = tf_to_code.take(tf)
        weights = tf_weights.take(codes) * vocabulary.weights.take(terms)
        squared_norms[indices] = np.bincount(
            lengths_to_parent_indices(sizes[indices]), weights**2, len(indices)
        )
        vectors.put(indices, terms, codes)

    while encoded_chunks:
        chunk_ids, *_, counts = encoded_chunks.pop()
        add_chunk(ids.searchsorted(chunk_ids), counts)
    np.sqrt(squared_norms, out=norms)
    release_memory()
    return BlockMaxIndex.of_coded(vectors), squared_norms / np.maximum(lengths, 1)


def _fit_calibration(
    margins: np.ndarray, toxic: np.ndarray
) -> tuple[float, float, float]:
    """Return the dilution, slope and intercept that minimize log loss on the examples."""
    if toxic.all() or not toxic.any():
        margins = np.zeros_like(margins)
    trials = []
    for dilution, margin in zip(SHRINKAGE_GRID, margins.T):
        slope, intercept = fit_platt_scaling(margin, toxic)
        loss = np.logaddexp(
            0, np.where(toxic, -1, 1) * (slope * margin + intercept)
        ).sum()
        trials.append((loss, dilution, slope, intercept))
    return min(trials)[1:]


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash (MinHash), which near-duplicates usually share."""
    words = TokenizedTexts(texts)
    hashes, text_indices = hash_shingles(
        words.hashes(), words.counts, FAMILY_SHINGLE_WORDS
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes)
    return pa.array(min_hashes)


def _count_term_labels(examples: pa.RecordBatch) -> dict:
    counts, terms = count_terms(examples["text"])
    toxic_term_ids = counts.term[numbers(examples, "toxic")[0][counts.text]]
    count_by_term = partial(np.bincount, minlength=len(terms))
    return {
        "term": terms,
        "examples": count_by_term(counts.term),
        "toxic": count_by_term(toxic_term_ids),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class _KnnClassifier:
    """Worker-side k-NN classifier holding the labelled examples and their index."""

    def __init__(
        self,
        vocabulary: _Vocabulary,
        ids: np.ndarray,
        toxic: np.ndarray,
        encoded_chunks: list[tuple],
        k: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._ids = ids
        self._toxic = toxic
        self._k = k
        self._mostly_toxic = (
            vocabulary.shares(vocabulary.examples, vocabulary.toxic)
            > (1 + vocabulary.toxic_share) / 2
        )
        self._index, self._densities = _build_example_index(
            vocabulary, ids, encoded_chunks
        )
        release_memory()

    def vote(self, texts: pa.Array, dilution: float) -> pa.StructArray:
        """Return each text's vote margin, mostly toxic terms and nearest neighbours."""
        vectors = _vectors(texts, self._vocabulary)
        text_indices, neighbour_indices, cosines = hits = self._neighbours(
            vectors, np.full(len(texts), -1)
        )
        neighbours = to_struct(
            doc_id=self._ids[neighbour_indices],
            toxic=self._toxic[neighbour_indices],
            cosine=cosines,
        )
        toxic_positions = np.flatnonzero(self._mostly_toxic.take(vectors.terms))
        return to_struct(
            margin=self._margins(vectors.densities, *hits, dilution),
            terms=to_list_array(
                self._vocabulary.terms.take(vectors.terms[toxic_positions]),
                toxic_positions.searchsorted(vectors.bounds),
            ),
            neighbours=to_list_array(
                neighbours,
                lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            ),
        )

    def left_out(self, texts: pa.Array, ids: pa.Array) -> pa.ListArray:
        """Return the leave-one-out margins of the given examples, one per candidate dilution."""
        example_indices = self._ids.searchsorted(ids)
        vectors = _vectors(texts, self._vocabulary, self._toxic[example_indices])
        hits = self._neighbours(vectors, example_indices)
        margins = [
            self._margins(vectors.densities, *hits, dilution)
            for dilution in SHRINKAGE_GRID
        ]
        return to_list_array(
            np.column_stack(margins).ravel(),
            np.arange(len(texts) + 1) * len(SHRINKAGE_GRID),
        )

    def _margins(
        self,
        densities: np.ndarray,
        text_indices: np.ndarray,
        neighbour_indices: np.ndarray,
        cosines: np.ndarray,
        dilution: float,
    ) -> np.ndarray:
        """Return toxic vote margins in [-1, 1]. Adding 1 to the denominator shrinks weak votes towards zero."""
        query_density = densities[text_indices]
        neighbour_density = self._densities[neighbour_indices]
        similarity = (
            np.minimum(cosines, 1)
            * (
                np.minimum(query_density, neighbour_density)
                / np.maximum(query_density, neighbour_density)
            )
            ** dilution
        )
        votes = similarity / (1 - similarity + MIN_DISTANCE)
        sum_by_text = partial(np.bincount, text_indices, minlength=len(densities))
        return sum_by_text(np.where(self._toxic[neighbour_indices], votes, -votes)) / (
            sum_by_text(votes) + 1
        )

    def _neighbours(
        self, vectors: _SparseVectors, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, example index and cosine similarity of each nearest neighbour, grouped by text."""
        nearest = np.full((len(excluded), self._k), -1)
        cosines = np.zeros((len(excluded), self._k))
        results = self._index.nearest_to_each(
            vectors.bounds, vectors.terms, vectors.weights, self._k, excluded
        )
        for text_index, (indices, scores) in enumerate(results):
            nearest[text_index, : len(indices)], cosines[text_index, : len(indices)] = (
                indices,
                scores,
            )
        return np.nonzero(nearest >= 0)[0], nearest[nearest >= 0], cosines[nearest >= 0]
