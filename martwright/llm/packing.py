"""Pack tokenized documents into training sequences by best-two-fit (Friesen and Langston, 1991).

A sequence is filled greedily, longest piece first. If space remains, its shortest piece is swapped for the best-fitting
pair of unpacked pieces, provided that the pair leaves less space unused. Pieces are hash-partitioned into pools of
bounded size that are packed independently, at an overhead of less than one sequence per pool.
"""

from __future__ import annotations

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    lengths_to_offsets,
    numbers,
    pack_binary,
    ranges,
    to_list_array,
    to_struct,
    unpack_binary,
)
from martwright.llm.tasks import broadcast_with_worker_cache, stored, text_function
from martwright.llm.vocabularies import read_tokenizer
from martwright.llm.words import TokenizedTexts

CAPACITY = 2048
POOL_SIZE = 10_000
TOKEN_ID = np.dtype("<u4")
# Each cached word takes about 30 bytes.
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 2000
# A tokenizer is treated as whitespace-insensitive if it encodes this text the same whole as word by word.
PROBE = " One two\tthree\n\n4 ,\x0b\x0c\rfive's "


def tokenize_and_split(
    docs: DataFrame, tokenizer: str | Path, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Encode each ``text``, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document), ``length`` and
    ``token_ids`` (unsigned 32-bit little-endian integers). A null or empty text encodes to just ``eos_id``. Every row
    is a separate document, including duplicates and rows with a null id. Empty input returns no rows, and other
    columns are ignored.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, read_tokenizer(tokenizer), TokenEncoder
    )

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, lengths = get_encoder().encode(texts)
        ids = np.insert(ids, lengths.cumsum(), eos_id)
        lengths = lengths + 1
        piece_counts = -(-lengths // capacity)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        offsets = np.append(
            np.repeat(lengths_to_offsets(lengths)[:-1], piece_counts)
            + piece_indices * capacity,
            len(ids),
        )
        fields = {
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(offsets),
        }
        return to_list_array(
            to_struct(**fields, token_ids=pack_binary(ids, offsets)),
            lengths_to_offsets(piece_counts),
        )

    pieces = text_function(
        encode_and_split,
        "ARRAY<STRUCT<piece: INT, start: BIGINT, length: BIGINT, token_ids: BINARY>>",
        "text",
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline_outer("pieces")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, so each sequence is contiguous from 0 and within ``capacity``.

    Every row is assigned once, including duplicates, and pieces of equal length are taken in their stored order. Rows
    whose ``length`` is null or not between 1 and ``capacity`` get nulls. Only lengths are sent to the packing tasks.
    """
    row = F.struct("*").alias("row")
    numbered = stored(
        pieces.select(
            F.monotonically_increasing_id().alias("serial"),
            F.col("length").cast("long"),
            row,
        )
    )
    valid_pieces = numbered.select("serial", "length").filter(
        F.col("length").between(1, capacity)
    )
    pools = valid_pieces.withColumn(
        "pool", F.pmod(F.xxhash64("serial"), valid_pieces.count() // pool_size + 1)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        row_ids, lengths = numbers(pool.sort_by("serial"), "serial", "length")
        sequences = best_two_fit(lengths, capacity)
        order = np.fromiter(chain.from_iterable(sequences), np.int64)
        piece_counts = np.array([len(sequence) for sequence in sequences])
        first_indices = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
        offsets = lengths_to_offsets(lengths[order])[:-1]
        row_ids = row_ids[order]
        return pa.table(
            {
                "serial": row_ids,
                "sequence_id": row_ids[first_indices],
                "offset": offsets - offsets[first_indices],
            }
        )

    assignments = pools.groupBy("pool").applyInArrow(
        pack_pool, "serial BIGINT, sequence_id BIGINT, offset BIGINT"
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        numbered.join(assignments, "serial", "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one row per ``sequence_id``, with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = {
        "token_ids": token_ids,
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .withColumns(columns)
        .drop("pieces")
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bin-pack the pieces and return each sequence as a list of indices into ``lengths``."""
    sizes, unpacked_counts = np.unique(lengths, return_counts=True)
    pieces_by_size = [
        iter(group.tolist())
        for group in np.split(
            np.argsort(lengths, kind="stable"), unpacked_counts.cumsum()[:-1]
        )
    ]
    sequences = []
    while unpacked_counts.any():
        selected, free_space = [], capacity
        while len(
            candidates := np.flatnonzero(
                unpacked_counts[: sizes.searchsorted(free_space, "right")]
            )
        ):
            selected.append(candidates[-1])
            unpacked_counts[candidates[-1]] -= 1
            free_space -= sizes[candidates[-1]]
        if free_space and len(selected) > 1:
            pair = _find_best_fit_pair(
                sizes, unpacked_counts, free_space + sizes[selected[-1]]
            )
            if sizes[pair].sum() > sizes[selected[-1]]:
                unpacked_counts[selected.pop()] += 1
                np.subtract.at(unpacked_counts, pair, 1)
                selected += pair
        sequences.append([next(pieces_by_size[size_index]) for size_index in selected])
    return sequences


def _find_best_fit_pair(
    sizes: np.ndarray, unpacked_counts: np.ndarray, free_space: int
) -> list[int]:
    """Return the size indices of the two unpacked pieces that best fill ``free_space``, or ``[]`` if no pair fits.

    Ties go to the most evenly sized pair, which saves short pieces for later.
    """
    available = np.flatnonzero(unpacked_counts[: sizes.searchsorted(free_space)])
    lengths = sizes[available]
    indices = np.arange(len(available))
    complements = np.minimum(
        lengths.searchsorted(free_space - lengths, "right") - 1,
        indices - (unpacked_counts[available] < 2),
    )
    if not (complements >= 0).any():
        return []
    best = np.argmax(np.where(complements >= 0, lengths + lengths[complements], 0))
    return [available[best], available[complements[best]]]


class TokenEncoder:
    """Encodes texts without adding special tokens. Ids are cached per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(PROBE) == [
            token for word in PROBE.split() for token in self._ids(word)
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text), TOKEN_ID) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = TokenizedTexts(texts)
        ids, offsets = unpack_binary(self._spellings_of(words), TOKEN_ID)
        return ids, np.diff(offsets[words.bounds])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Reset the word cache. ``_places`` maps the sorted ``_hashes`` to their packed token ids in ``_spellings``."""
        self._hashes, self._places = np.empty(0, np.int64), np.empty(0, np.int32)
        self._spellings = pa.array([], pa.binary())

    def _spellings_of(self, words: TokenizedTexts) -> pa.Array:
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        hashes, hash_indices = np.unique(words.hashes(), return_inverse=True)
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[hash_indices] = np.arange(len(hash_indices))
        insert_positions = self._hashes.searchsorted(hashes)
        misses = np.flatnonzero(
            insert_positions == self._hashes.searchsorted(hashes, "right")
        )
        uncached_words = words.phrases(word_positions[misses], np.ones_like(misses))
        encoded_batches = (
            self._spell(uncached_words.slice(start, WORDS_PER_CALL))
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        self._places = np.insert(
            self._places,
            insert_positions[misses],
            len(self._hashes) + np.arange(len(misses)),
        )
        self._hashes = np.insert(self._hashes, insert_positions[misses], hashes[misses])
        self._spellings = pa.concat_arrays([self._spellings, *encoded_batches])
        return self._spellings.take(
            self._places[self._hashes.searchsorted(hashes)][hash_indices]
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return pack_binary(
            np.array(encoding.ids, TOKEN_ID),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )
