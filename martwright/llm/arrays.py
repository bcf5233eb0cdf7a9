"""NumPy and Arrow helpers for use inside Spark tasks.

A ragged array is stored as flat ``values`` and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Approximate number of text bytes a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 4 << 20


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    hashes = first.view(np.uint64) * GOLDEN_GAMMA + second.view(np.uint64)
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes.view(np.int64)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The last two subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, modulo 2**64."""
    return np.diff(lengths_to_offsets(values)[offsets])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def flags_to_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask marking the start of each list to offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(table: pa.Table | pa.RecordBatch, *column_names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [
        combine_chunks(table[name]).to_numpy(zero_copy_only=False)
        for name in column_names
    ]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in an array column, or 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_binary(values: np.ndarray, offsets: ArrayLike) -> pa.BinaryArray:
    """Pack numeric lists into a binary column, which Spark transfers without per-element overhead."""
    byte_offsets = pa.array(np.multiply(offsets, values.itemsize), pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets."""
    column = combine_chunks(column).cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes over a non-null column, releasing unused memory after each."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, stop in pairwise(
        flags_to_offsets(changes(start_offsets // size)).tolist()
    ):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Their separate allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def best_first_top_k(
    upper_bounds: np.ndarray,
    score_blocks: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    k: int,
    min_score: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k`` items scoring at least ``min_score``, breaking ties by smaller id.

    No item in block ``b`` scores above ``upper_bounds[b]``. Blocks are scored in descending order of upper bound, in
    batches that double in size, until the ``k``-th best score exceeds the next block's upper bound.
    """
    ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    pending_blocks = np.argsort(-upper_bounds, kind="stable")
    batch_size = 2
    while len(
        pending_blocks := pending_blocks[upper_bounds[pending_blocks] >= min_score]
    ):
        new_ids, new_scores = score_blocks(pending_blocks[:batch_size])
        meets_threshold = new_scores >= min_score
        ids = np.append(ids, new_ids[meets_threshold])
        scores = np.append(scores, new_scores[meets_threshold])
        top_indices = np.lexsort((ids, -scores))[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
        if len(scores) == k:
            min_score = scores[-1]
        pending_blocks = pending_blocks[batch_size:]
        batch_size = 2 * batch_size
    return ids, scores
