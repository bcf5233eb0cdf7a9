"""Word tokenization on ASCII whitespace.

Tasks compare words and n-grams by 64-bit hash. The collision probability for a given pair is 1 in 2**64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    lengths_to_offsets,
    combined,
    lengths_to_parent_indices,
    pack_binary,
    ranges,
    sliding_reduce,
    segment_sums,
    to_list_array,
    unpack_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Appended to every text so that an 8-byte read from any offset in a word stays in bounds.
TEXT_PADDING = " " * 8
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)
# Words up to this many bytes use vectorized hashing, 8 bytes at a time; longer words are hashed individually.
SHORT_WORD_LENGTH = 40
# Padding value for texts shorter than one shingle.
NO_WORD_SENTINEL = 1


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(column: Column | str) -> Column:
    """Split a text column into an array of words."""
    return F.regexp_extract_all(sanitize_text(column), F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with duplicate or null ids, unless their text also matches."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


class TokenizedTexts:
    """A batch of texts as one flat word sequence, with per-text word ``counts`` and offsets (``bounds``)."""

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", TEXT_PADDING)
        self._bytes, self._text_bounds = unpack_binary(padded, np.uint8)
        in_word = (self._bytes != 0x20) & (self._bytes - 0x09 > 0x0D - 0x09)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = self._edges[::2].copy()
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        int64_view = np.ndarray(len(self._bytes) - 7, "<i8", self._bytes, strides=1)
        starts = self._starts
        sizes = self._edges[1::2] - self._starts
        hashes = combined(
            sizes, int64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, SHORT_WORD_LENGTH, 8):
            remaining = sizes[pending] - offset
            block = (
                int64_view[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = combined(hashes[pending], block)
            pending = pending[remaining > 8]
        for word_index in pending:
            word_bytes = self._bytes[
                starts[word_index] : starts[word_index] + sizes[word_index]
            ]
            hashes.view(np.uint64)[word_index] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Return the given word spans, each joined with single spaces."""
        words_and_gaps = pack_binary(
            self._bytes, np.append(self._edges, len(self._bytes))
        ).view(pa.string())
        return pc.binary_join(
            to_list_array(
                words_and_gaps.take(2 * ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            " ",
        )

    def without(self, drop_mask: np.ndarray) -> pa.StringArray:
        """Return the texts with the words in ``drop_mask`` and their trailing whitespace removed."""
        ends = self._text_bounds[1:] - len(TEXT_PADDING)
        next_starts = np.append(self._starts, len(self._bytes))[1:]
        drop_sizes = np.where(
            drop_mask,
            np.minimum(next_starts, np.repeat(ends, self.counts)) - self._starts,
            0,
        )
        keep_mask = np.ones(len(self._bytes), bool)
        keep_mask[ranges(self._starts[drop_mask], drop_sizes[drop_mask])] = False
        keep_mask[ranges(ends, np.full(len(ends), len(TEXT_PADDING)))] = False
        sizes = ends - self._text_bounds[:-1] - segment_sums(drop_sizes, self.bounds)
        return pack_binary(self._bytes[keep_mask], lengths_to_offsets(sizes)).view(
            pa.string()
        )


def hash_shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each ``width``-word shingle. A shorter non-empty text yields one shingle."""
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(hashes, np.repeat(counts.cumsum(), pad_counts), NO_WORD_SENTINEL)
    shingle_counts = np.maximum(counts + pad_counts - width + 1, 0)
    return sliding_reduce(padded, width, combined)[
        ranges(lengths_to_offsets(counts + pad_counts)[:-1], shingle_counts)
    ], lengths_to_parent_indices(shingle_counts)
