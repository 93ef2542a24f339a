"""A word-level FM-index over one shard of documents (Ferragina and Manzini, 2000).

The shard is encoded as one sequence of word ids, with a zero separator after each document. The index stores its
Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array. It does not store the original text.
"""

from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import lengths_to_bounds, row_indices_at
from tillstar.llm.suffixes import suffix_ranks
from tillstar.llm.words import Words

# Distance between sampled text positions. Locating an occurrence takes fewer LF-mapping steps than this.
SAMPLE_INTERVAL = 16
INDEX_SCHEMA = "vocabulary array<binary>, smaller binary, tree binary, sampled binary, samples binary, bounds binary"


class BitVector:
    """Bits packed into 64-bit blocks, with the cumulative popcount before each block for rank queries."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks
        self._before = lengths_to_bounds(np.bitwise_count(blocks))

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8"))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """An integer sequence stored as one bit vector per level, most significant bit first.

    Within a level, all left children precede all right children, so one rank query maps a node to its child.
    """

    def __init__(self, levels: list[BitVector], length: int):
        self.levels = levels
        self._zeros = [
            length - level.ones_before(np.array([length]))[0] for level in levels
        ]

    @classmethod
    def of(cls, symbols: np.ndarray, height: int) -> Self:
        levels = []
        for shift in reversed(range(height)):
            bits = symbols & (1 << shift) != 0
            levels.append(BitVector.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(levels, len(symbols))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        node = np.stack([np.zeros_like(positions), positions])
        for depth in range(len(self.levels)):
            node = self._descend(
                depth, node, symbols >> (len(self.levels) - 1 - depth) & 1
            )
        return node[1] - node[0]

    def at(self, positions: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(positions)
        for depth, level in enumerate(self.levels):
            bits = level.at(positions)
            symbols = symbols << 1 | bits
            positions = self._descend(depth, positions, bits)
        return symbols

    def _descend(
        self, depth: int, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones = self.levels[depth].ones_before(positions)
        return np.where(bits, self._zeros[depth] + ones, positions - ones)


class FMIndex:
    """A searchable FM-index deserialized from one row of :data:`INDEX_SCHEMA`."""

    def __init__(self, row: pa.RecordBatch):
        def read_array(name: str, dtype: str = "<i8") -> np.ndarray:
            return np.frombuffer(row[name][0].as_py(), dtype)

        self._vocabulary = row["vocabulary"].flatten().cast(pa.large_binary())
        self._smaller = read_array("smaller")
        self._samples = read_array("samples")
        self._bounds = read_array("bounds")
        levels = read_array("tree", "<u8").reshape(
            _wavelet_tree_height(self._vocabulary), -1
        )
        self._tree = WaveletTree(
            [BitVector(level) for level in levels], self._bounds[-1]
        )
        self._sampled = BitVector(read_array("sampled", "<u8"))

    def word_counts(self) -> np.ndarray:
        return np.diff(self._bounds) - 1

    def search(
        self, tokens: pa.Array, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the matching suffix array range for each phrase in ``tokens``.

        Backward search runs on all phrases together, one word per step, and skips a phrase once its range is empty.
        """
        symbols = pc.index_in(tokens, self._vocabulary).fill_null(-1).to_numpy() + 1
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._bounds[-1])
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (n_matched < lengths))
            word_ids = symbols[starts[active] + lengths[active] - 1 - n_matched]
            low[active] = self._step_back(word_ids, low[active])
            high[active] = np.where(
                word_ids > 0, self._step_back(word_ids, high[active]), low[active]
            )
        return low, high - low

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and word offset for each suffix rank, by LF-mapping back to a sampled suffix."""
        positions = np.zeros(len(ranks), np.int64)
        pending = np.arange(len(ranks))
        while len(pending):
            is_sampled = self._sampled.at(ranks)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.ones_before(ranks[is_sampled])
            ]
            pending = pending[~is_sampled]
            ranks = ranks[~is_sampled]
            positions[pending] += 1
            ranks = self._step_back(self._tree.at(ranks), ranks)
        doc_indices = row_indices_at(self._bounds, positions)
        return doc_indices, positions - self._bounds[doc_indices]

    def _step_back(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return self._smaller[symbols] + self._tree.rank(symbols, ranks)


def build_index(words: Words) -> dict[str, pa.Array]:
    """Build an FM-index as single-row :data:`INDEX_SCHEMA` columns. ``words`` must cover at least one document."""
    encoded = words.spellings.dictionary_encode()
    text = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
    bounds = words.bounds + np.arange(len(words.bounds))
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[suffix_ranks(text, bounds[[0, -1]])] = np.arange(len(text))
    tree = WaveletTree.of(
        text[suffix_array - 1], _wavelet_tree_height(encoded.dictionary)
    )

    # Also sample the first word of every document, so that locating an occurrence never crosses a separator.
    position_mask = np.zeros(len(text), bool)
    position_mask[::SAMPLE_INTERVAL] = position_mask[bounds[:-1]] = True
    is_sampled = position_mask[suffix_array]
    arrays = {
        "smaller": lengths_to_bounds(np.bincount(text)),
        "tree": np.stack([level.blocks for level in tree.levels]),
        "sampled": BitVector.of(is_sampled).blocks,
        "samples": suffix_array[is_sampled],
        "bounds": bounds,
    }
    vocabulary = pa.ListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary.cast(pa.binary())
    )
    return {"vocabulary": vocabulary} | {
        name: pa.array([array.tobytes()]) for name, array in arrays.items()
    }


def _wavelet_tree_height(vocabulary: pa.Array) -> int:
    return max(len(vocabulary).bit_length(), 1)
