"""The subset of prefix-free parsing (Boucher et al., 2019) needed to find fixed-length repeats.

A *window* is the ``length`` bytes at a given position, i.e. a suffix truncated to the repeat length. A rolling
hash selects *triggers*, and each window is assigned to the first trigger it contains. This splits the text into
*phrases*, each ending where its trigger ends, so every window is a phrase suffix followed by a parse suffix.
The phrase boundary depends only on the window's own bytes, so equal windows split at the same offset. They are
therefore adjacent when windows are sorted by phrase suffix rank and then by parse suffix rank.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillstar.llm.arrays import (
    lengths_to_bounds,
    flatten_to_bytes,
    build_sparse_min_table,
    row_indices_at,
    concat_ranges,
    run_bounds,
    sliding_argmin,
    stable_argsort,
    window_starts,
)
from tillstar.llm.suffixes import suffix_ranks

_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for finding repeats of ``length`` bytes."""

    length: int

    @property
    def core(self) -> int:
        """Size of the core: the bytes, starting at the trigger, that every window of a phrase contains."""
        return self.length // 4 + 1

    @property
    def trigger(self) -> int:
        """Width of the rolling hash in bytes: a power of two no larger than the core."""
        return 1 << min(self.core, 16).bit_length() - 1

    def parse(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Split texts into phrases and return each phrase's source row index, along with the phrase columns.

        A phrase has ``windows`` consecutive windows beginning at ``start``, and its trigger is at ``start + lead``.
        ``core`` is the hash of its core, and ``context`` is the hash of all bytes covered by its windows.
        """
        data, bounds = flatten_to_bytes(texts)
        starts = window_starts(bounds, self.length)
        triggers = self._next_triggers(np.frombuffer(data, np.uint8))[starts]
        phrase_bounds = run_bounds(triggers)
        starts = starts[phrase_bounds[:-1]]
        triggers = triggers[phrase_bounds[:-1]]
        n_windows = np.diff(phrase_bounds)
        rows = row_indices_at(bounds, starts)
        return rows, {
            "core": _hash_ranges(data, triggers, triggers + self.core),
            "context": _hash_ranges(data, starts, starts + n_windows + self.length - 1),
            "start": (starts - bounds[rows]).astype(np.int32),
            "windows": n_windows.astype(np.int32),
            "lead": (triggers - starts).astype(np.int32),
        }

    def _next_triggers(self, data: np.ndarray) -> np.ndarray:
        """Return each window's trigger: the first position that hashes below the threshold and fits a full core.

        If there is none, fall back to the position with the minimum hash. This bounds phrase length for any input.
        """
        hashes = (data.astype(np.uint32) + 1) * np.uint32(_HASH_BASE)
        width = 1
        while width < self.trigger:
            hashes = (
                hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32))
                + hashes[width:]
            )
            width = 2 * width
        n_candidates = self.length - self.core + 1
        return sliding_argmin(
            np.maximum(hashes, np.uint32((2**32 - 1) // n_candidates)), n_candidates
        )

    def repeated_windows(
        self, group_ids: np.ndarray, contexts: pa.Array, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and offset of every window that occurs more than once in its group's contexts."""
        data, bounds = flatten_to_bytes(contexts)
        n_windows = np.diff(bounds) - self.length + 1
        rows = np.repeat(np.arange(len(n_windows)), n_windows)
        offsets = concat_ranges(np.zeros_like(n_windows), n_windows)

        dictionary_ranks, entry_starts = self._rank_dictionary(
            data, bounds[:-1], trigger_offsets, group_ids
        )
        parse_ranks, lcp = self._rank_parse(
            data, bounds[:-1] + trigger_offsets, bounds[1:]
        )
        phrase_ranks = dictionary_ranks[entry_starts[rows] + offsets]
        order = stable_argsort(phrase_ranks * len(n_windows) + parse_ranks[rows])

        # Adjacent windows with the same phrase suffix are equal if their parse suffixes match to the window's end.
        ties = np.flatnonzero(np.diff(phrase_ranks[order]) == 0)
        lower, upper = order[ties], order[ties + 1]
        match_lengths = _range_minimum(
            lcp, parse_ranks[rows[lower]], parse_ranks[rows[upper]]
        )
        is_equal = (
            trigger_offsets[rows[lower]] - offsets[lower] + match_lengths >= self.length
        )
        is_repeated = np.zeros(len(rows), bool)
        is_repeated[lower[is_equal]] = is_repeated[upper[is_equal]] = True
        return rows[is_repeated], offsets[is_repeated]

    def _rank_dictionary(
        self,
        data: bytes,
        starts: np.ndarray,
        trigger_offsets: np.ndarray,
        group_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix ranks of each group's distinct phrases, and each row's offset into that dictionary."""
        lengths = trigger_offsets + self.trigger
        first_row_by_phrase = {}
        phrases = zip(group_ids.tolist(), _pieces(data, starts, starts + lengths))
        first_rows = [
            first_row_by_phrase.setdefault(phrase, row)
            for row, phrase in enumerate(phrases)
        ]
        distinct, phrase_ids = np.unique(first_rows, return_inverse=True)
        symbols = np.frombuffer(data, np.uint8)[
            concat_ranges(starts[distinct], lengths[distinct])
        ]
        bounds = lengths_to_bounds(lengths[distinct])
        return (
            suffix_ranks(
                np.repeat(group_ids[distinct], lengths[distinct]) << 8 | symbols, bounds
            ),
            bounds[phrase_ids],
        )

    def _rank_parse(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's parse suffix rank, and the longest common prefix (LCP) length of each rank and the next."""
        suffixes = _pieces(data, starts, ends)
        order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
        padded = (
            np.array(suffixes, f"S{self.length}")[order]
            .view(np.uint8)
            .reshape(-1, self.length)
        )
        mismatches = padded[:-1] != padded[1:]
        lengths = (ends - starts)[order]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.length)
        return np.argsort(order), np.minimum(lcp, np.minimum(lengths[:-1], lengths[1:]))


def _pieces(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    chunks = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(starts)
    ).view(np.int64)


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    table = build_sparse_min_table(values)
    levels = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
