"""Find and remove passages duplicated across documents using Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Its *anchor* (minimizer) is the minimum hash of its shorter n-grams,
so identical windows have the same anchor. Each text splits into *spans* of consecutive windows that share an anchor.

1. Select candidate spans. A span can only contain a duplicate if its anchor appears in at least two documents.
2. Count the windows in those spans to verify duplicates and find the first document that contains each one.
   In that document, merge consecutive windows that always occur together into a passage.
3. Shard the passages by anchor and compile them into automata. Each candidate span is matched only against the
   automaton for its anchor, and matching compares the actual words rather than hashes.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    lengths_to_offsets,
    changes,
    combined,
    list_lengths,
    numbers,
    lengths_to_parent_indices,
    ranges,
    flags_to_offsets,
    sliding_reduce,
    segment_sums,
    to_struct,
    combine_chunks,
)
from martwright.llm.tasks import (
    Materializer,
    map_text_batches,
    probe_shards,
    staging,
    stored,
    text_function,
)
from martwright.llm.words import TokenizedTexts, row_key
from martwright.operators.joins import lookup_join
from martwright.session import get_shuffle_partitions

WINDOW_WORDS = 50
# Maximum text size per automaton (which uses about 25 times that in memory), and text size scanned per call.
AUTOMATON_BYTES = 2 << 20
STREAM_BYTES = 8 << 20
# The automaton scans a state's transitions linearly, so encode each word as a few symbols from a small alphabet.
SYMBOLS_PER_WORD = 3
OCCURRENCES = (
    "doc_id BIGINT, row_key BIGINT, start BIGINT, length BIGINT, first_doc_id BIGINT"
)


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find every occurrence of a passage of at least ``window`` words that appears in multiple documents.

    Returns ``doc_id``, ``row_key``, ``start`` (zero-based word offset), ``length`` in words, and ``first_doc_id``, the
    smallest id containing the passage. Long duplicates are returned as overlapping passages. Rows with the same id
    count as one document, and repetition within a single document is not duplication. Rows with a null id or text are
    skipped. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    texts_df = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    with staging(spark) as materialize:
        candidates_df = materialize(
            _find_candidate_texts(texts_df, window, materialize)
        )
        passages_df = materialize(_verify_passages(candidates_df, window))
        schema = (
            "anchor BIGINT, doc_id BIGINT, row_key BIGINT, start BIGINT, words STRING"
        )
        spans_df = materialize(
            map_text_batches(
                candidates_df, partial(_extract_candidate_spans, width=window), schema
            )
        )
        text_bytes = F.octet_length("words")
        # Size shards to be half full on average, so that few need a second automaton.
        num_shards = max(
            2
            * (passages_df.select(F.sum(text_bytes)).first()[0] or 0)
            // AUTOMATON_BYTES,
            get_shuffle_partitions(spark),
        )
        passages_df, spans_df = (
            df.withColumn("shard", F.pmod("anchor", num_shards))
            for df in (passages_df, spans_df)
        )
        loads = {
            "entry_load": text_bytes / AUTOMATON_BYTES,
            "probe_load": text_bytes / STREAM_BYTES,
        }
        return stored(
            probe_shards(passages_df, spans_df, _locate_passages, OCCURRENCES, **loads)
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns all rows and columns with the deduplicated ``text``, adding or replacing ``n_words`` (the original count)
    and ``n_removed``. Each word is removed along with its trailing whitespace; the rest of the text is unchanged.
    Duplicates are detected on the original input. Null text stays null and has zero words. Rows with a null id are
    excluded from matching. Duplicate rows get identical results, and empty input returns no rows.
    """
    duplicates_df = find_repeated_passages(docs, window).filter("first_doc_id < doc_id")
    spans_df = duplicates_df.groupBy("doc_id", "row_key").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        F.struct("*").alias("row"),
    )
    dedup_result = text_function(
        _remove_spans,
        "text STRING, n_words BIGINT, n_removed BIGINT",
        "row.text",
        F.col("spans"),
    )
    row = F.col("row").withField(
        "text", F.expr("IF(cut.n_removed > 0, cut.text, row.text)")
    )
    row = row.withField("n_words", F.col("cut.n_words")).withField(
        "n_removed", F.col("cut.n_removed")
    )
    deduped_df = keyed_df.join(spans_df, ["doc_id", "row_key"], "left").withColumn(
        "cut", dedup_result
    )
    # The generator blocks predicate pushdown on the counts, which would run the UDF twice, in a second worker per core.
    deduped_df = deduped_df.select("row", F.explode_outer(F.array("cut")).alias("cut"))
    return deduped_df.select(row.alias("row")).select("row.*")


def _find_candidate_texts(
    texts_df: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    """Return the distinct texts that share ``anchors`` with other documents."""
    anchors_df = materialize(
        map_text_batches(
            texts_df,
            partial(_extract_anchors, width=width),
            "anchor BIGINT, doc_id BIGINT",
        )
    )
    shared_anchors_df = (
        anchors_df.groupBy("anchor")
        .agg(F.expr("min(doc_id) < max(doc_id) AS shared"))
        .filter("shared")
    )
    doc_anchors_df = lookup_join(
        anchors_df,
        materialize(shared_anchors_df.drop("shared")),
        ["anchor"],
        "left_semi",
    )
    candidates_df = texts_df.join(
        doc_anchors_df.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")),
        "doc_id",
    )
    return candidates_df.withColumn("row_key", row_key()).dropDuplicates(
        ["doc_id", "row_key"]
    )


def _verify_passages(candidates_df: DataFrame, width: int) -> DataFrame:
    windows_df = map_text_batches(
        candidates_df,
        partial(_fingerprint_windows, width=width),
        "hash BIGINT, doc_id BIGINT, before BIGINT",
    )
    window_stats_df = windows_df.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("times"),
        F.expr("min(before) = max(before) AND min(before) != 0 AS one_lead_in"),
    )
    # The size of each collected list is bounded by the document's word count.
    repeated_windows = F.collect_list(F.struct("hash", "times", "one_lead_in")).alias(
        "recurring"
    )
    first_seen_df = (
        window_stats_df.filter("doc_id < last_doc_id")
        .groupBy("doc_id")
        .agg(repeated_windows)
    )
    schema = "anchor BIGINT, first_doc_id BIGINT, words STRING"
    return map_text_batches(
        candidates_df.drop("anchors").join(first_seen_df, "doc_id"),
        partial(_merge_repeated_windows, width=width),
        schema,
    )


class _Windows:
    """Sliding word windows over a batch of documents, each with a ``row`` index, ``first`` word index and ``anchor``.

    If the batch has an ``anchors`` column, only windows with one of those anchors are kept.
    """

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.words = TokenizedTexts(batch["text"])
        self.width = width
        self.word_hashes = self.words.hashes()
        windows_per_row = np.maximum(self.words.counts - width + 1, 0)
        self.row, self.first = lengths_to_parent_indices(windows_per_row), ranges(
            self.words.bounds[:-1], windows_per_row
        )
        ngram_size = max(width // 3, 1)
        self.anchor = sliding_reduce(
            sliding_reduce(self.word_hashes, ngram_size, combined),
            width - ngram_size + 1,
            np.minimum,
        )[self.first]
        if "anchors" in batch.column_names:
            self.keep(
                pc.is_in(self.anchor, batch["anchors"].flatten()).to_numpy(
                    zero_copy_only=False
                )
            )

    def keep(self, mask: np.ndarray) -> None:
        self.row, self.first, self.anchor = (
            self.row[mask],
            self.first[mask],
            self.anchor[mask],
        )

    def hashes(self) -> np.ndarray:
        return sliding_reduce(self.word_hashes, self.width, combined)[self.first]

    def opens_stretch(self) -> np.ndarray:
        return changes(self.row, self.anchor, self.first - np.arange(len(self.first)))

    def spelled(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Return the text covered by each run of consecutive windows."""
        return self.words.phrases(self.first[starts], lengths + self.width - 1)


def _extract_anchors(batch: pa.RecordBatch, width: int) -> dict:
    windows = _Windows(batch, width)
    windows.keep(windows.opens_stretch())
    return {"anchor": windows.anchor, "doc_id": batch["doc_id"].take(windows.row)}


def _fingerprint_windows(batch: pa.RecordBatch, width: int) -> dict:
    """Hash each window. ``before`` holds the hash of the preceding word, or 0 at the start of a span."""
    windows = _Windows(batch, width)
    prev_word_hashes = np.where(
        windows.opens_stretch(), 0, windows.word_hashes[windows.first - 1]
    )
    return {
        "hash": windows.hashes(),
        "doc_id": batch["doc_id"].take(windows.row),
        "before": prev_word_hashes,
    }


def _merge_repeated_windows(batch: pa.RecordBatch, width: int) -> dict:
    """Merge repeated windows into passages.

    If a window always has the same predecessor and both are equally frequent, the two always occur together.
    """
    windows = _Windows(batch, width)
    repeated_windows = pa.RecordBatch.from_struct_array(batch["recurring"].flatten())
    repeated_keys = combined(
        lengths_to_parent_indices(list_lengths(batch["recurring"])),
        repeated_windows["hash"].to_numpy(),
    )
    match_indices = pc.index_in(
        combined(windows.row, windows.hashes()), pa.array(repeated_keys)
    )
    windows.keep(match_indices.is_valid().to_numpy(zero_copy_only=False))
    match_indices = match_indices.drop_null().to_numpy()
    counts, has_unique_predecessor = numbers(
        repeated_windows.take(match_indices), "times", "one_lead_in"
    )
    offsets = flags_to_offsets(
        windows.opens_stretch() | changes(counts) | ~has_unique_predecessor
    )
    unique_indices = np.sort(
        np.unique(match_indices[offsets[:-1]], return_index=True)[1]
    )
    starts = offsets[unique_indices]
    return {
        "anchor": windows.anchor[starts],
        "first_doc_id": batch["doc_id"].take(windows.row[starts]),
        "words": windows.spelled(starts, np.diff(offsets)[unique_indices]),
    }


def _extract_candidate_spans(batch: pa.RecordBatch, width: int) -> dict:
    windows = _Windows(batch, width)
    offsets = flags_to_offsets(windows.opens_stretch())
    starts = offsets[:-1]
    rows = windows.row[offsets[:-1]]
    return {
        "anchor": windows.anchor[starts],
        "doc_id": batch["doc_id"].take(rows),
        "row_key": batch["row_key"].take(rows),
        "start": windows.first[starts] - windows.words.bounds[rows],
        "words": windows.spelled(starts, np.diff(offsets)),
    }


def _encode_as_symbols(
    phrases: pa.ListArray, vocabulary: pa.Array
) -> tuple[str, np.ndarray]:
    """Return word lists as one symbol string plus their word offsets. The unknown-word id terminates each list."""
    unknown_id = len(vocabulary)
    lengths = list_lengths(phrases)
    word_ids = np.insert(
        pc.index_in(phrases.flatten(), vocabulary).fill_null(unknown_id),
        lengths.cumsum(),
        unknown_id,
    )
    base = int(unknown_id ** (1 / SYMBOLS_PER_WORD)) + 2
    positions = np.arange(SYMBOLS_PER_WORD)
    # Each position uses a disjoint symbol range, so matches can only start on a word boundary.
    symbol_table = (
        np.arange(unknown_id + 1)[:, None] // base**positions % base
        + base * positions
        + 1
    ).astype("<u2")
    return symbol_table.take(word_ids, axis=0).tobytes().decode(
        "utf-16-le"
    ), lengths_to_offsets(lengths + 1)


def _locate_passages(passages: pa.Table, spans: pa.Table) -> dict:
    patterns = pc.split_pattern(combine_chunks(passages["words"]), " ")
    vocabulary = patterns.flatten().unique()
    encoded_patterns, offsets = _encode_as_symbols(patterns, vocabulary)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, (start, stop) in enumerate(
        pairwise((offsets * SYMBOLS_PER_WORD).tolist())
    ):
        automaton.add_word(encoded_patterns[start : stop - SYMBOLS_PER_WORD], index)
    automaton.make_automaton()

    encoded_spans, offsets = _encode_as_symbols(
        pc.split_pattern(combine_chunks(spans["words"]), " "), vocabulary
    )
    last_symbol, passage_indices = (
        np.fromiter(chain.from_iterable(automaton.iter(encoded_spans)), np.int64)
        .reshape(-1, 2)
        .T
    )
    length = list_lengths(patterns)[passage_indices]
    first_word = (last_symbol + 1) // SYMBOLS_PER_WORD - length
    span_indices = np.searchsorted(offsets, first_word, "right") - 1
    doc_ids, row_keys, start = numbers(spans, "doc_id", "row_key", "start")
    return {
        "doc_id": doc_ids[span_indices],
        "row_key": row_keys[span_indices],
        "start": start[span_indices] + first_word - offsets[span_indices],
        "length": length,
        "first_doc_id": numbers(passages, "first_doc_id")[0][passage_indices],
    }


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts)
    start, length = (field.to_numpy() for field in spans.flatten().flatten())
    first_word = start + np.repeat(words.bounds[:-1], list_lengths(spans))
    num_positions = words.bounds[-1] + 1
    is_removed = (
        np.bincount(first_word, minlength=num_positions)
        - np.bincount(first_word + length, minlength=num_positions)
    ).cumsum()[:-1] > 0
    return to_struct(
        text=words.without(is_removed),
        n_words=words.counts,
        n_removed=segment_sums(is_removed, words.bounds),
    )
