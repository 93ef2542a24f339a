"""Vectorized word tokenization for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Tokenizing UTF-8
bytes gives the same words as tokenizing characters, since every byte of a non-ASCII character is non-ASCII.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillstar.llm.arrays import (
    lengths_to_bounds,
    flatten_to_bytes,
    hash_multiplier,
    mix_hashes,
    window_starts,
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_CASE_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words of a batch of texts. ``starts`` and ``ends`` are byte offsets within each word's text."""

    spellings: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Vectorized over 8-byte chunks; words over 32 bytes are hashed one by one."""
        data, bounds = flatten_to_bytes(self.spellings)
        chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
        lengths = np.diff(bounds)

        def read_chunk(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                chunks[bounds[:-1][indices] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
            )

        hashes, remaining = mix_hashes(read_chunk(slice(None), 0)), np.flatnonzero(
            lengths > 8
        )
        for offset in (8, 16, 24):
            hashes[remaining] = mix_hashes(
                hashes[remaining] + read_chunk(remaining, offset)
            )
            remaining = remaining[lengths[remaining] > offset + 8]
        hashes[remaining] = [
            xxhash.xxh3_64_intdigest(word)
            for word in self.spellings.take(remaining).to_pylist()
        ]
        return hashes


def split_words(texts: pa.Array) -> Words:
    data, text_bounds = flatten_to_bytes(texts)
    normalized = data.translate(_CASE_FOLD_TABLE)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    buffers = [
        None,
        pa.py_buffer(lengths_to_bounds(ends - starts)),
        pa.py_buffer(normalized.translate(None, b"\0")),
    ]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    bounds = np.searchsorted(starts, text_bounds)
    text_offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
    return Words(tokens, bounds, starts - text_offsets, ends - text_offsets)


def hash_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``width`` consecutive words, and the bounds of each text's hashes."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:num_windows]
    for offset in range(1, width):
        combined = (
            combined * hash_multiplier(0) + word_hashes[offset : offset + num_windows]
        )
    return combined[window_starts(bounds, width)], lengths_to_bounds(
        np.maximum(np.diff(bounds) - width + 1, 0)
    )
