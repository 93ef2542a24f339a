"""Array utilities for Spark tasks. Ragged arrays are stored flat, with row i at ``bounds[i]:bounds[i + 1]``."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. This bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 1 << 20


def slice_by_size(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices totalling at most ``limit`` bytes or tokens. An oversized text gets its own slice and is not split."""
    lengths = (
        texts.value_lengths()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    bounds = lengths_to_bounds(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch[column], limit):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and each would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of every window of ``width`` elements that fits within a single row."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(changes(values)), len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Sorting keys packed with their index is three times as fast."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` 32-bit values."""
    packed_minima = values.astype(np.uint64) << 32 | np.arange(
        len(values), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        covered = covered + step
    return (packed_minima & 0xFFFFFFFF).view(np.int64)


def build_sparse_min_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries: ``table[k, i]`` is the minimum of ``values[i : i + 2**k]``."""
    table = np.tile(values, (max(len(values).bit_length(), 1), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level] = table[level - 1]
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


def mix_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudo-random permutation to 64-bit values, using the SplitMix64 constants."""
    mixed = hashes + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def hash_multiplier(seed: int) -> np.uint64:
    """Return an odd pseudo-random multiplier. One multiplication is enough to permute values that are already hashed."""
    return mix_hashes(np.zeros(1, np.uint64), seed)[0] | np.uint64(1)
