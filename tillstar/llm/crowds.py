"""Compare all passages that share a signature by the Jaccard similarity of their tokens.

Three optimizations avoid an all-pairs comparison in a single task without losing matches. Passages with too many
singleton tokens (tokens that occur only once) are pruned. Identical runs are matched in sequence and deduplicated.
Signatures that still have many runs are split into blocks, and each pair of blocks is compared as one tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillstar.llm.arrays import (
    lengths_to_bounds,
    changes,
    element_row_indices,
    concat_ranges,
    run_bounds,
    mix_hashes,
    slice_batches,
    window_starts,
)
from tillstar.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    broadcast_if_small,
    store,
    stored,
    join_doc_results,
)
from tillstar.llm.neighbours import adjacent_pairs

BLOCK_RUNS = 512
SET_BATCH_SIZE = 96

_RUNS_SCHEMA = f"{DOC_KEY_SCHEMA}, signature long, first long, tokens array<long>"
_MATCHES_SCHEMA = f"{DOC_KEY_SCHEMA}, source_id long, source_key long, start long, end long, source_start long, source_end long"


def matches_within_signatures(
    excerpts_df: DataFrame, length: int, words: int, similarity: float
) -> DataFrame:
    """Match each passage to a similar one in another run with the same signature, preferring an earlier passage.

    ``excerpts_df`` is a materialized table of documents with their ``runs``, the ``tokens`` those runs cover, and the
    ``offsets`` of the runs within those tokens. A passage has ``length`` tokens, which span ``words`` words.
    """
    trim_fn = partial(_trim_runs, length=length, similarity=similarity)
    match_fn = partial(
        _match_passages, length=length, words=words, similarity=similarity
    )
    with (
        stored(_singleton_token_offsets(excerpts_df)) as singletons_df,
        stored(
            join_doc_results(excerpts_df, singletons_df).mapInArrow(
                trim_fn, _RUNS_SCHEMA
            )
        ) as runs_df,
        stored(_wordings(runs_df)) as distinct_runs_df,
    ):
        return _copies(runs_df, length, words).union(
            store(_build_tiles(distinct_runs_df).mapInArrow(match_fn, _MATCHES_SCHEMA))
        )


def _singleton_token_offsets(excerpts_df: DataFrame) -> DataFrame:
    """Return, per document, the offsets of tokens that occur exactly once across all excerpts."""
    tokens_df = excerpts_df.select(
        *DOC_KEY_COLUMNS, posexplode("tokens").alias("offset", "token")
    )
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY_COLUMNS, "offset")]
    singletons_df = (
        tokens_df.groupBy("token")
        .agg(count("*").alias("uses"), *location_aggs)
        .filter(col("uses") == 1)
    )
    return singletons_df.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list("offset").alias("lone")
    )


def _copies(runs_df: DataFrame, length: int, words: int) -> DataFrame:
    """Match each run to the previous run with the same signature and tokens."""
    end = col("first") + size("tokens") + (words - length)
    content_hash = xxhash64("signature", "tokens")
    spans_df = runs_df.select(
        *DOC_KEY_COLUMNS,
        col("first").alias("start"),
        end.alias("end"),
        content_hash.alias("wording"),
    )
    with adjacent_pairs(
        spans_df, "wording", [asc_nulls_last("doc_id"), "text_key", "start"]
    ) as pairs_df:
        matches_df = pairs_df.selectExpr(
            *(
                "later.doc_id",
                "later.text_key",
                "earlier.doc_id source_id",
                "earlier.text_key source_key",
            ),
            *(
                "later.start",
                "later.end",
                "earlier.start source_start",
                "earlier.end source_end",
            ),
        )
        is_cross_document = struct(*DOC_KEY_COLUMNS) != struct(
            "source_id", "source_key"
        )
        return store(
            matches_df.filter(
                is_cross_document | (col("start") - col("source_start") >= length)
            )
        )


def _wordings(runs_df: DataFrame) -> DataFrame:
    """Deduplicate the runs of each signature, keeping the locations of their ``earliest`` and ``latest`` occurrences."""
    location = struct(
        col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS, "first"
    )
    return runs_df.groupBy("signature", "tokens").agg(
        F.min(location).alias("earliest"), F.max(location).alias("latest")
    )


def _build_tiles(distinct_runs_df: DataFrame) -> DataFrame:
    """Group ``runs`` into tiles so that every pair with the same signature appears together in at least one tile."""
    block_counts_df = distinct_runs_df.groupBy("signature").agg(
        ceil(count("*") / BLOCK_RUNS).alias("blocks")
    )
    blocked_df = distinct_runs_df.join(
        broadcast_if_small(store(block_counts_df.filter(col("blocks") > 1))),
        "signature",
        "left",
    )
    blocked_df = blocked_df.withColumn("block", pmod(xxhash64("tokens"), col("blocks")))
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), col("block"))
    replicated_df = blocked_df.withColumn("other", explode_outer(other_blocks))
    runs_by_tile = replicated_df.groupBy(
        "signature", least("block", "other"), greatest("block", "other")
    )
    tiles_df = runs_by_tile.agg(
        collect_list(struct("tokens", "earliest", "latest")).alias("runs")
    )
    return tiles_df.filter(size("runs") > 1).select("runs")


def _candidate_mask(
    is_singleton: np.ndarray, starts: np.ndarray, length: int, similarity: float
) -> np.ndarray:
    """Flag passages that could match. A passage's fraction of non-singleton tokens is an upper bound on its similarity."""
    prefix_counts = lengths_to_bounds(is_singleton)
    return (
        length - (prefix_counts[starts + length] - prefix_counts[starts])
    ) / length >= similarity


def _trim_runs(
    batches: Iterator[pa.RecordBatch], length: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield each run with its tokens, trimmed to the span from its first to its last candidate passage."""
    for batch in slice_batches(batches, "tokens", 1 << 16):
        tokens = batch["tokens"].flatten().to_numpy()
        bounds = lengths_to_bounds(batch["tokens"].value_lengths().to_numpy())
        is_singleton = np.zeros(len(tokens), bool)
        singleton_counts = batch["lone"].value_lengths().fill_null(0).to_numpy()
        is_singleton[
            bounds[:-1].repeat(singleton_counts) + batch["lone"].flatten().to_numpy()
        ] = True

        runs, row_idx = (
            batch["runs"].flatten(),
            batch["runs"].value_parent_indices().to_numpy(),
        )
        run_starts = bounds[row_idx] + batch["offsets"].flatten().to_numpy()
        passage_counts = runs.field("passages").to_numpy()
        starts, run_idx = concat_ranges(
            run_starts, passage_counts
        ), element_row_indices(lengths_to_bounds(passage_counts))
        is_candidate = _candidate_mask(is_singleton, starts, length, similarity)
        starts, run_idx = starts[is_candidate], run_idx[is_candidate]
        group_bounds = run_bounds(run_idx)
        run_idx, span_starts, span_ends = (
            run_idx[group_bounds[:-1]],
            starts[group_bounds[:-1]],
            starts[group_bounds[1:] - 1] + length,
        )
        yield pa.record_batch(
            {name: batch[name].take(row_idx[run_idx]) for name in DOC_KEY_COLUMNS}
            | {
                "signature": runs.field("signature").take(run_idx),
                "first": runs.field("first").to_numpy()[run_idx]
                + span_starts
                - run_starts[run_idx],
                "tokens": pa.ListArray.from_arrays(
                    lengths_to_bounds(span_ends - span_starts),
                    tokens[concat_ranges(span_starts, span_ends - span_starts)],
                ),
            }
        )


def _match_passages(
    batches: Iterator[pa.RecordBatch], length: int, words: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Match each passage to the earliest similar passage in its tile, falling back to the latest."""
    for batch in slice_batches(batches, "runs", 2048):
        runs, tiles = (
            batch["runs"].flatten(),
            batch["runs"].value_parent_indices().to_numpy(),
        )
        bounds = lengths_to_bounds(runs.field("tokens").value_lengths().to_numpy())
        run_idx, salts = element_row_indices(bounds), mix_hashes(
            tiles.astype(np.uint64)
        )
        tokens = (
            runs.field("tokens").flatten().to_numpy().view(np.uint64) + salts[run_idx]
        )
        _, tokens, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        starts = window_starts(bounds, length)
        starts = starts[
            _candidate_mask(token_counts[tokens] == 1, starts, length, similarity)
        ]
        if not len(starts):
            continue

        # Pack document rank and offset into a position that follows corpus order, with a wide gap between documents.
        locations, run_idx = (
            pa.concat_arrays([runs.field("earliest"), runs.field("latest")]),
            run_idx[starts],
        )
        run_positions = (
            _document_ranks(locations) << 32 | locations.field("first").to_numpy()
        )
        early, late = (
            run_positions[run_idx + offset] + starts - bounds[run_idx]
            for offset in (0, len(runs))
        )
        passages = sliding_window_view(tokens.astype(np.int32), length)[starts]
        earliest_match, latest_match = _find_similar_rows(
            passages, token_counts == 1, tiles[run_idx], early, late, similarity
        )

        use_earliest = (
            (earliest_match >= 0)
            & (run_idx[earliest_match] != run_idx)
            & (early[earliest_match] + length <= early)
        )
        use_latest = (
            ~use_earliest
            & (latest_match >= 0)
            & (run_idx[latest_match] != run_idx)
            & (early + length <= late[latest_match])
        )
        later = np.concatenate(
            [run_idx[use_earliest], run_idx[latest_match[use_latest]] + len(runs)]
        )
        source = np.concatenate(
            [run_idx[earliest_match[use_earliest]], run_idx[use_latest]]
        )
        start = (
            np.concatenate([early[use_earliest], late[latest_match[use_latest]]])
            & 0xFFFFFFFF
        )
        source_start = (
            np.concatenate([early[earliest_match[use_earliest]], early[use_latest]])
            & 0xFFFFFFFF
        )
        yield _merge_overlapping_matches(
            locations, later, source, start, source_start, words
        )


def _document_ranks(locations: pa.StructArray) -> np.ndarray:
    keys = [
        locations.field(name).cast(pa.int64()).fill_null(0).to_numpy()
        for name in ("text_key", "doc_id", "unnamed")
    ]
    order = np.lexsort(keys)
    ranks = np.empty(len(locations), np.int64)
    ranks[order] = np.cumsum(np.any([changes(key[order]) for key in keys], axis=0))
    return ranks


def _find_similar_rows(
    passages: np.ndarray,
    is_singleton: np.ndarray,
    tiles: np.ndarray,
    early: np.ndarray,
    late: np.ndarray,
    similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of token ids, find the similar rows in its tile with minimum ``early`` and maximum ``late``, or -1.

    Rows that differ only in singleton tokens are equally similar to any other row, so they are compared as one set.
    """
    num_rows, blank = len(passages), len(is_singleton)
    sets = np.sort(passages, axis=1)
    is_duplicate = np.diff(sets, axis=1, prepend=np.int32(-1)) == 0
    sizes = (~is_duplicate).sum(axis=1)
    sets[is_duplicate | is_singleton[sets]] = blank
    sets.sort(axis=1)
    # Big-endian bytes sort in numeric order, which keeps each tile's sets contiguous.
    keys = np.column_stack(
        [tiles.astype(np.int32), sizes.astype(np.int32), sets]
    ).astype(">i4")
    _, unique_rows, set_idx = np.unique(
        keys.view(f"V{keys[0].nbytes}").ravel(), return_index=True, return_inverse=True
    )

    orders = np.stack([np.argsort(early), np.argsort(-late)])
    ranks, best_ranks = np.full((2, 2, len(unique_rows)), num_rows, np.int32)
    for order, set_ranks in zip(orders, ranks):
        np.minimum.at(set_ranks, set_idx[order], np.arange(num_rows, dtype=np.int32))
    for row_slice, candidates, is_similar in _iter_similar_sets(
        sets[unique_rows], sizes[unique_rows], tiles[unique_rows], blank, similarity
    ):
        for set_ranks, match_ranks in zip(ranks, best_ranks):
            match_ranks[row_slice] = np.where(
                is_similar, set_ranks[candidates], num_rows
            ).min(axis=1, initial=num_rows)
    earliest_match, latest_match = (
        np.append(order, -1)[match_ranks[set_idx]]
        for order, match_ranks in zip(orders, best_ranks)
    )
    return earliest_match, latest_match


def _iter_similar_sets(
    sets: np.ndarray,
    sizes: np.ndarray,
    tiles: np.ndarray,
    blank: int,
    similarity: float,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch of sets, the candidates in its tiles with enough token overlap, and a mask of similar pairs."""
    columns = np.zeros(blank + 1, np.int32)
    for batch_start in range(0, len(sets), SET_BATCH_SIZE):
        row_slice = slice(batch_start, batch_start + SET_BATCH_SIZE)
        low, high = np.searchsorted(
            tiles, [tiles[batch_start], tiles[row_slice][-1] + 1]
        )
        batch_tokens = np.sort(sets[row_slice], axis=None)
        batch_tokens = batch_tokens[changes(batch_tokens) & (batch_tokens != blank)]
        columns[batch_tokens] = np.arange(1, len(batch_tokens) + 1)
        candidates = low + np.flatnonzero(
            np.count_nonzero(columns[sets[low:high]], axis=1) / sizes[low:high]
            >= similarity
        )
        left, right = (
            _indicator_matrix(columns[sets[selector]], len(batch_tokens))
            for selector in (row_slice, candidates)
        )
        columns[batch_tokens] = 0
        intersection_sizes = (left @ right.T).astype(np.int32)
        yield row_slice, candidates, intersection_sizes / (
            sizes[row_slice, None] + sizes[candidates] - intersection_sizes
        ) >= similarity


def _indicator_matrix(columns: np.ndarray, width: int) -> np.ndarray:
    """Build a multi-hot matrix with ones in the given columns of each row. Column 0 is padding and is always zero."""
    matrix = np.zeros((len(columns), width + 1), np.float32)
    np.put_along_axis(matrix, columns, 1, axis=1)
    matrix[:, 0] = 0
    return matrix


def _merge_overlapping_matches(
    locations: pa.StructArray,
    later: np.ndarray,
    source: np.ndarray,
    start: np.ndarray,
    source_start: np.ndarray,
    words: int,
) -> pa.RecordBatch:
    """Merge passage matches between the same pair of runs into a single row when they overlap on both sides."""
    order = np.lexsort([source_start, start, source, later])
    later, source, start, source_start = (
        values[order] for values in (later, source, start, source_start)
    )
    gap_masks = [
        np.abs(np.diff(positions, prepend=0)) > words
        for positions in (start, source_start)
    ]
    group_starts = np.flatnonzero(
        np.any([changes(later), changes(source), *gap_masks], axis=0)
    )
    columns = {
        name: locations.field(name).take(later[group_starts])
        for name in DOC_KEY_COLUMNS
    }
    for name, alias in zip(DOC_KEY_COLUMNS, ("source_id", "source_key")):
        columns[alias] = locations.field(name).take(source[group_starts])
    for prefix, positions in (("", start), ("source_", source_start)):
        columns[f"{prefix}start"] = np.minimum.reduceat(positions, group_starts)
        columns[f"{prefix}end"] = np.maximum.reduceat(positions, group_starts) + words
    return pa.record_batch(columns)
