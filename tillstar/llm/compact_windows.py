"""Compute min-hashes for all passages of a text at once using compact windows (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum of the range its subtree spans, and therefore
the min-hash of every passage within that range that contains the node. This (left, centre, right) triple is called
a compact window. Only about 2n / t of the n nodes span at least the t tokens of a passage.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import (
    changes,
    build_sparse_min_table,
    hash_multiplier,
    element_row_indices,
    row_indices_at,
    mix_hashes,
    sliding_argmin,
    window_starts,
)


class CompactWindows(NamedTuple):
    """Cartesian tree nodes in text order. ``left`` and ``right`` are the first and last token of each node's subtree."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class Signatures(NamedTuple):
    """Runs of passages with equal min-hashes, starting at tokens ``first`` to ``last``. One min-hash is at ``centre``."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def find_compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, length: int
) -> CompactWindows:
    """Find the nodes of each text's Cartesian tree that span at least ``length`` tokens. Ties go to the leftmost hash.

    These nodes are exactly the passage minima, so the rest of the tree is never built. A subtree ends before the
    nearest smaller node on either side, which is an ancestor and therefore also a passage minimum.
    """
    min_positions = sliding_argmin(hashes, length)[window_starts(bounds, length)]
    centres = min_positions[changes(min_positions)]
    keys = hashes[centres].astype(np.uint64) << 32 | centres.view(np.uint64)
    text_idx = row_indices_at(bounds, centres)
    padded_centres = np.concatenate([[-1], centres, [len(hashes)]])
    left = padded_centres[_previous_smaller_indices(keys) + 1] + 1
    right = padded_centres[len(keys) - _previous_smaller_indices(keys[::-1])[::-1]] - 1
    return CompactWindows(
        np.maximum(left, bounds[text_idx]),
        centres,
        np.minimum(right, bounds[text_idx + 1] - 1),
    )


def compute_signatures(
    tokens: np.ndarray, bounds: np.ndarray, length: int, seeds: Sequence[int]
) -> Signatures:
    """Compute signatures with an interval join of the compact windows from one hash function per seed.

    Each hash function's windows partition a text's passages, and the join intersects these partitions. Two passages
    share all their min-hashes if and only if their resulting intervals have the same signature.
    """
    trees = [
        find_compact_windows(tokens * hash_multiplier(seed) >> 32, bounds, length)
        for seed in seeds
    ]
    interval_starts = [
        np.maximum(tree.left, tree.centre - length + 1) for tree in trees
    ]
    first = np.sort(np.concatenate(interval_starts))
    node_indices = [row_indices_at(starts, first) for starts in interval_starts]
    last = np.min(
        [
            np.minimum(tree.centre, tree.right - length + 1)[idx]
            for tree, idx in zip(trees, node_indices)
        ],
        axis=0,
    )
    centres = [tree.centre[idx] for tree, idx in zip(trees, node_indices)]
    signature = reduce(
        lambda acc, centre: mix_hashes(acc + tokens[centre], seeds[0]),
        centres,
        np.uint64(0),
    )

    # Merge adjacent intervals: when a token repeats, the minimum moves to its next occurrence with the same signature.
    run_offsets = np.append(
        np.flatnonzero(changes(signature) | changes(row_indices_at(bounds, first))),
        len(first),
    )
    return Signatures(
        signature[run_offsets[:-1]],
        first[run_offsets[:-1]],
        last[run_offsets[1:] - 1],
        centres[0][run_offsets[:-1]],
    )


def sliding_jaccard(
    left: np.ndarray, right: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return the token-set Jaccard similarity of two aligned sequences for each window in ``window_starts``."""
    positions, salt = np.arange(len(left)), mix_hashes(
        element_row_indices(bounds).view(np.uint64)
    )
    tokens = np.stack([left + salt, right + salt], axis=1).ravel()
    order = np.argsort(tokens, kind="stable")
    tokens, positions, is_right = tokens[order], positions[order // 2], order % 2 == 1
    starts = window_starts(bounds, length)
    left_size, right_size, union_size = (
        _sliding_distinct(tokens[selector], positions[selector], len(left), length)[
            starts
        ]
        for selector in (~is_right, is_right, slice(None))
    )
    return (left_size + right_size - union_size) / union_size


def _sliding_distinct(
    tokens: np.ndarray, positions: np.ndarray, num_positions: int, length: int
) -> np.ndarray:
    """Count distinct tokens per window by their first occurrence in it. Inputs must be sorted by token, then position."""
    previous_positions = np.where(changes(tokens), -1, np.roll(positions, 1))
    increments = np.bincount(
        np.maximum(previous_positions, positions - length) + 1,
        minlength=num_positions + 1,
    )
    return np.cumsum(
        increments - np.bincount(positions + 1, minlength=num_positions + 1)
    )


def _previous_smaller_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller key to the left of each key, or -1. Keys must be distinct."""
    table = build_sparse_min_table(keys)
    range_starts = np.arange(len(keys))
    for level in reversed(range(len(table))):
        candidates = range_starts - (1 << level)
        np.copyto(
            range_starts,
            candidates,
            where=(candidates >= 0) & (table[level].take(candidates) > keys),
        )
    return range_starts - 1
