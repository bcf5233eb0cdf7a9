"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Two sets that meet the threshold share a prefix token under *any* global token ordering, so a candidate pair must pass
the prefix filter under several orderings before it is verified (Rong et al., "Efficient and scalable processing of
string similarity join", 2013). The first ordering is by ascending exact corpus frequency, and its prefix tokens are
the bucket keys. The others are independent random permutations. In every ordering, shingles unique to one document
come first, so a document whose prefix contains only unique shingles is pruned up front.

Pairs are never materialized as rows. Identical sets are deduplicated before the join, buckets are split into tiles of
bounded size, and a tile returns one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    lengths_to_offsets,
    changes,
    combined,
    list_lengths,
    numbers,
    lengths_to_parent_indices,
    pack_binary,
    ranges,
    segment_sums,
    to_list_array,
    unpack_binary,
    combine_chunks,
)
from martwright.llm.corpus_counts import DocumentBlock, BlockedCorpus
from martwright.llm.tasks import Materializer, staging, stored
from martwright.llm.words import row_key, hash_shingles
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join

SHINGLES_PER_BLOCK = 1_000_000
# Leading tokens stored with each posting. This is enough to skip most pairs that an earlier bucket already covers.
LEADING_TOKENS = 8
TILE_KEYS = ["token", "low", "high"]
PROFILE_SCHEMA = """doc_id BIGINT, row_key BIGINT, n_shingles BIGINT, set_id BIGINT,
    n_shared BIGINT, shared BINARY, prefix ARRAY<BIGINT>"""


@dataclass(frozen=True)
class SimilarityOptions:
    """Join settings. Documents match if their shingles of ``shingle_words`` words reach the Jaccard ``threshold``.

    ``orders`` (the number of token orderings) and ``block_size`` (the side length of a tile) only affect performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_size: int = 2048

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.orders, self.block_size) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and all other settings positive: {self}"
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles in each set's prefix, given its total and shared shingle counts."""
        numerator, denominator = self.ratio()
        min_overlap = np.maximum(-(-sizes * numerator // denominator), 1)
        return np.maximum(n_shared - min_overlap + 1, 0)


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Group similar documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_links`` (the number
    of matching documents) for each row.

    Words are compared after ASCII lowercasing. A text shorter than a shingle counts as one shingle; a null or blank
    text has none and matches nothing. Duplicate rows are separate documents that match each other. Rows with a null id
    are matched normally, and a component with only null ids gets a null ``component_id``. Empty input returns no rows,
    and other columns are ignored.
    """
    grouped = _assign_groups(docs, similarity, count_links=True)
    return grouped.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep one document per group from :func:`find_similarity_groups`, with all its columns unchanged.

    The document with the smallest id is kept, nulls last. Rows with the same id and text are deduplicated. Links are
    not counted here, so the cost of a large group of near duplicates is linear in its size.
    """
    duplicates = _assign_groups(docs, similarity, count_links=False).filter(
        "row_key != first.row_key"
    )
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key")
    )
    deduplicated = docs.select(
        key.alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return deduplicated.join(
        duplicates.select(F.struct("doc_id", "row_key").alias("key")),
        "key",
        "left_anti",
    ).select("row.*")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityOptions, count_links: bool
) -> DataFrame:
    """Add each row's group representative as ``first``. ``n_links`` is complete only if ``count_links`` is set."""
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    with staging(docs.sparkSession) as stage:
        profiles = _build_profiles(docs, similarity, stage)
        sets = stage(
            profiles.filter("n_shared > 0")
            .groupBy("set_id")
            .agg(
                F.count("*").alias("copies"),
                F.min(sort_key).alias("first"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "n_shared", "shared", "prefix")
                ),
            )
        )
        postings = stage(_build_postings(sets, similarity, stage))
        block_columns = {
            "block": F.pmod("set_id", "blocks"),
            "probing": F.col("blocks") if count_links else F.lit(1),
        }
        links = stage(
            _find_similar_pairs(postings.withColumns(block_columns), sets, similarity)
        )
        labels = _label_components(links)
        if (
            not count_links
            and not (large_buckets := postings.filter("blocks > 1")).isEmpty()
        ):
            labels = _label_components(
                links.union(
                    stage(
                        _find_similar_pairs(
                            _rebalance_large_buckets(
                                large_buckets, labels, similarity, stage
                            ),
                            sets,
                            similarity,
                        )
                    )
                )
            )

        neighbour_counts = links.groupBy("set_id").agg(
            F.sum("neighbours").alias("neighbours")
        )
        labelled = stage(
            sets.join(labels, "set_id", "left")
            .join(neighbour_counts, "set_id", "left")
            .selectExpr(
                "set_id",
                "first",
                "nvl(label, set_id) AS label",
                "copies - 1 + nvl(neighbours, 0) AS n_links",
            )
        )
        representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
        set_groups = stage(
            lookup_join(labelled.drop("first"), representatives, ["label"]).drop(
                "label"
            )
        )
        doc_groups = lookup_join(
            profiles.select("doc_id", "row_key", "n_shingles", "set_id"),
            set_groups,
            ["set_id"],
            "left",
        )
        return stored(
            doc_groups.withColumn("first", F.coalesce("first", sort_key)).fillna(
                0, "n_links"
            )
        )


def _build_profiles(
    docs: DataFrame, similarity: SimilarityOptions, materialize: Materializer
) -> DataFrame:
    """Compute each row's set size and, for rows that can match, the shared shingles (rarest first) and their prefix."""
    with staging(docs.sparkSession) as stage:
        corpus = BlockedCorpus(
            docs.select(
                F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
            ),
            stage,
        )
        frequencies = corpus.count(
            partial(_count_shingles, width=similarity.shingle_words)
        )
        return materialize(
            corpus.map_blocks(
                [frequencies],
                partial(_profile_block, similarity=similarity),
                PROFILE_SCHEMA,
            )
        )


def _num_blocks(similarity: SimilarityOptions) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold a group's postings."""
    required_blocks = F.greatest(
        F.count("*") / similarity.block_size, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    return F.least(F.ceil(required_blocks), F.count("*"))


def _build_postings(
    sets: DataFrame, similarity: SimilarityOptions, stage: Materializer
) -> DataFrame:
    """Build one posting per set and prefix token, with some of the set's earlier tokens as ``leading``.

    A bucket is skipped if all its sets start with the same earlier token, or if an earlier bucket has the same sets.
    """
    prefix = F.posexplode("prefix").alias("position", "token")
    tokens = sets.select(
        "set_id", "n_shingles", "n_shared", F.col("prefix")[0].alias("lead"), prefix
    )
    buckets = tokens.groupBy("token").agg(
        _num_blocks(similarity).alias("blocks"),
        F.bit_xor("set_id").alias("members"),
        F.min("position").alias("earliest"),
        F.expr(
            "count(*) > 1 AND (min(lead) != max(lead) OR min(position) = 0) AS needed"
        ),
    )
    distinct_buckets = (
        buckets.filter("needed")
        .groupBy("members", "blocks")
        .agg(F.min_by("token", "earliest").alias("token"))
    )
    postings = lookup_join(
        tokens.drop("lead"), stage(distinct_buckets.drop("members")), ["token"]
    )
    sorted_postings = F.sort_array(
        F.collect_list(F.struct("position", "token", "blocks"))
    ).alias("postings")
    return (
        postings.groupBy("set_id", "n_shingles", "n_shared")
        .agg(sorted_postings)
        .withColumn("leading", F.slice("postings.token", 1, LEADING_TOKENS))
        .select("*", F.posexplode("postings").alias("before", "posting"))
        .selectExpr(
            "set_id",
            "n_shingles",
            "n_shared",
            "posting.*",
            "slice(leading, 1, before) AS leading",
        )
    )


def _rebalance_large_buckets(
    postings: DataFrame,
    labels: DataFrame,
    similarity: SimilarityOptions,
    stage: Materializer,
) -> DataFrame:
    """Reassign blocks so that only the sets outside a bucket's largest known component probe the others."""
    labelled = stage(
        postings.join(labels, "set_id", "left").withColumn(
            "label", F.coalesce("label", "set_id")
        )
    )
    largest = (
        labelled.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(F.max_by("label", "count").alias("main"))
    )
    flagged = stage(
        lookup_join(labelled, stage(largest), ["token"]).withColumn(
            "outside", F.expr("label != main")
        )
    )
    probe_blocks = (
        flagged.filter("outside")
        .groupBy("token")
        .agg(_num_blocks(similarity).alias("probing"))
    )
    block = F.expr("IF(outside, pmod(set_id, probing), probing + pmod(set_id, blocks))")
    return lookup_join(flagged, probe_blocks, ["token"]).withColumns(
        {"block": block, "blocks": F.expr("probing + blocks")}
    )


def _find_similar_pairs(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Compare the first ``probing`` blocks of each bucket with all its ``blocks``.

    A prefilter on the postings alone finds the sets that have a candidate, and only those are shuffled to the tile.
    """
    other_block = F.explode(
        F.expr("sequence(0L, IF(block < probing, blocks, probing) - 1)")
    )
    tile_columns = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    tiled = (
        postings.withColumn("other", other_block)
        .withColumns(tile_columns)
        .drop("other", "blocks", "probing")
    )
    prefiltered = tiled.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: _prefilter_tile(tile, similarity), tiled.drop("leading").schema
    )
    candidates = prefiltered.join(sets.select("set_id", "copies", "shared"), "set_id")
    schema = "set_id BIGINT, root BIGINT, neighbours BIGINT"
    return candidates.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: _verify_candidates(tile, similarity), schema
    )


def _label_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.selectExpr("set_id AS a", "root AS b")
    ).withColumnRenamed("node", "set_id")


def _build_shingle_sets(
    block: DocumentBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles, each document's set as indices into them, and the set sizes."""
    hashes, doc_indices = hash_shingles(block.words, block.counts, width)
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    packed_keys = np.sort(doc_indices << 32 | shingle_indices)
    packed_keys = packed_keys[changes(packed_keys)]
    return (
        shingles,
        packed_keys & 0xFFFFFFFF,
        np.bincount(packed_keys >> 32, minlength=len(block.counts)),
    )


def _count_shingles(block: DocumentBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, shingle_indices, _ = _build_shingle_sets(block, width)
    return shingles, np.bincount(shingle_indices)


def _profile_block(
    block: DocumentBlock, totals: list[np.ndarray], similarity: SimilarityOptions
) -> dict:
    shingles, shingle_indices, sizes = _build_shingle_sets(
        block, similarity.shingle_words
    )
    tokens = shingles[shingle_indices]
    frequency = totals[0][shingle_indices]
    doc_indices = lengths_to_parent_indices(sizes)
    n_shared = segment_sums(frequency > 1, lengths_to_offsets(sizes))
    prefix_lengths = similarity.prefix_length(sizes, n_shared)
    n_shared[prefix_lengths == 0] = 0
    shared_indices = np.flatnonzero((frequency > 1) & (n_shared > 0)[doc_indices])
    # Each set is already sorted by hash, so the stable sort breaks frequency ties by hash.
    shared = tokens[
        shared_indices[
            np.lexsort((frequency[shared_indices], doc_indices[shared_indices]))
        ]
    ]
    offsets = lengths_to_offsets(n_shared)
    return {
        "doc_id": block.columns["doc_id"],
        "row_key": block.columns["row_key"],
        "n_shingles": sizes,
        "set_id": pa.array(
            combined(segment_sums(tokens, lengths_to_offsets(sizes)), sizes),
            mask=n_shared == 0,
        ),
        "n_shared": n_shared,
        "shared": pack_binary(shared, offsets),
        "prefix": to_list_array(
            shared[ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        ),
    }


class _TokenLists:
    """One list of distinct tokens per row of a tile."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        distinct_tokens, self._slots = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(distinct_tokens), bool)
        self._lengths = lengths
        self._bounds = lengths_to_offsets(lengths)

    def common(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Count the tokens that ``row`` shares with each of the ``candidates``."""
        token_indices = self._slots[self._bounds[row] : self._bounds[row + 1]]
        self._marks[token_indices] = True
        hits = self._marks[
            self._slots[ranges(self._bounds[candidates], self._lengths[candidates])]
        ]
        self._marks[token_indices] = False
        return segment_sums(hits, lengths_to_offsets(self._lengths[candidates]))


def _generate_candidates(
    tile: pa.Table, earlier_tokens: _TokenLists, similarity: SimilarityOptions
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with its candidate matches. A pair belongs to the bucket of its first shared token.

    The tokens from that position on therefore bound the overlap, which also prunes sets of very different sizes.
    """
    numerator, denominator = similarity.ratio()
    sizes, n_shared, position, block, low, high = numbers(
        tile, "n_shingles", "n_shared", "position", "block", *TILE_KEYS[1:]
    )
    n_remaining = n_shared - position
    high_rows = np.flatnonzero(block == high)
    for row in np.flatnonzero(block == low):
        candidates = high_rows[high_rows > row] if low[0] == high[0] else high_rows
        max_overlap = np.minimum(n_remaining[candidates], n_remaining[row])
        candidates = candidates[
            (numerator + denominator) * max_overlap
            >= numerator * (sizes[candidates] + sizes[row])
        ]
        if len(candidates) and position[row]:
            candidates = candidates[earlier_tokens.common(row, candidates) == 0]
        if len(candidates):
            yield row, candidates


def _prefilter_tile(tile: pa.Table, similarity: SimilarityOptions) -> pa.Table:
    leading_tokens = _TokenLists(
        combine_chunks(tile["leading"]).flatten().to_numpy(),
        list_lengths(tile["leading"]),
    )
    has_candidate = np.zeros(len(tile), bool)
    for row, candidates in _generate_candidates(tile, leading_tokens, similarity):
        has_candidate[row] = has_candidate[candidates] = True
    return tile.drop_columns("leading").filter(has_candidate)


def _shuffled_prefixes(
    tokens: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, seed: int
) -> _TokenLists:
    ranks = np.split(combined(tokens, np.array([seed])), offsets[1:-1])
    return _TokenLists(
        np.concatenate(
            [np.sort(set_ranks)[:length] for set_ranks, length in zip(ranks, lengths)]
        ),
        lengths,
    )


def _verify_candidates(tile: pa.Table, similarity: SimilarityOptions) -> pa.Table:
    """Return each matched set with its component root within this tile and the number of documents it matches."""
    numerator, denominator = similarity.ratio()
    set_ids, sizes, copies, position = numbers(
        tile, "set_id", "n_shingles", "copies", "position"
    )
    tokens, offsets = unpack_binary(tile["shared"], np.int64)
    prefix_lengths = similarity.prefix_length(sizes, np.diff(offsets))
    earlier_tokens = _TokenLists(tokens[ranges(offsets[:-1], position)], position)
    prefix_filters = [
        _shuffled_prefixes(tokens, offsets, prefix_lengths, seed)
        for seed in range(1, similarity.orders)
    ]
    sets = _TokenLists(tokens, np.diff(offsets))
    roots = set_ids.copy()
    neighbour_counts = np.zeros(len(tile), np.int64)
    for row, candidates in _generate_candidates(tile, earlier_tokens, similarity):
        for prefixes in prefix_filters:
            candidates = candidates[prefixes.common(row, candidates) > 0]
        matches = candidates[
            (numerator + denominator) * sets.common(row, candidates)
            >= numerator * (sizes[candidates] + sizes[row])
        ]
        neighbour_counts[row] += copies[matches].sum()
        neighbour_counts[matches] += copies[row]
        roots_to_merge = roots[np.append(matches, row)]
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"set_id": set_ids, "root": roots, "neighbours": neighbour_counts}
    ).filter(neighbour_counts > 0)
