"""In-memory suffix sorting for the sequences within a single task."""

import numpy as np

from tillstar.llm.arrays import changes, stable_argsort


def suffix_ranks(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array: for the suffix at each position, the number of smaller suffixes.

    Suffixes stop at the end of their own sequence, and equal suffixes from different sequences share a rank.
    Uses prefix doubling, where each pass only re-sorts the suffixes that are still tied.
    """
    sequence_ends = np.repeat(bounds[1:], np.diff(bounds))
    ranks = np.zeros(len(symbols) + 1, np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = stable_argsort(keys)
        tied = tied[order]
        is_run_start = changes(keys[order])
        refined_ranks = ranks[tied]
        refined_ranks += _run_start_indices(is_run_start) - _run_start_indices(
            changes(refined_ranks)
        )
        ranks[tied] = refined_ranks

        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        tied = tied[tied + prefix_length <= sequence_ends[tied]]
        next_ranks = np.where(
            tied + prefix_length < sequence_ends[tied],
            ranks[tied + prefix_length] + 1,
            0,
        )
        keys = ranks[tied] * len(ranks) + next_ranks
        prefix_length = 2 * prefix_length
    return ranks[:-1]


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
