"""Find near-duplicate passages in a corpus and keep only the first occurrence of each.

Tokens are word shingles. For each band of hash functions, compact windows are combined into runs of passages that
share a signature. Each run is linked to the previous run with that signature in the corpus, so a passage in n
documents produces a chain of n - 1 candidate pairs rather than all pairs. Candidates are then verified on the text.

With the default bands, two passages with similarity 0.8 share a signature with probability 0.95, and verification
also checks the passages around each candidate. Exact duplicates share every signature. An unrelated passage or a
differently edited copy with the same signature can break a chain. So if a link fails verification in any band,
:mod:`tillstar.llm.crowds` compares all passages with that signature. This ensures that no passage is missed if it
shares a signature with one of its near-duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    collect_list,
    collect_set,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillstar.llm.arrays import (
    lengths_to_bounds,
    flatten_to_bytes,
    row_indices_at,
    concat_ranges,
    slice_batches,
    window_starts,
)
from tillstar.llm.compact_windows import compute_signatures, sliding_jaccard
from tillstar.llm.crowds import matches_within_signatures
from tillstar.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    store,
    stored,
    join_doc_results,
)
from tillstar.llm.neighbours import adjacent_pairs
from tillstar.llm.spans import SPANS_SCHEMA, remove_word_spans, merge, merge_lists, span
from tillstar.llm.words import hash_shingles, split_words
from tillstar.operators.joins import lookup

_SOURCE_KEY_COLUMNS = ("source_id", "source_key")
_RUNS_SCHEMA = f"{DOC_KEY_SCHEMA}, signature long, centre int, before int, passages int"
_RUN_LIST_SCHEMA = "array<struct<signature: long, first: int, passages: int>>"
_RUN_TOKENS_SCHEMA = f"{DOC_KEY_SCHEMA}, runs {_RUN_LIST_SCHEMA}, offsets array<long>, tokens array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two passages of ``passage_words`` words match if the Jaccard similarity of their shingles is at least
    ``similarity``.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    @property
    def tokens(self) -> int:
        return self.passage_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove near-duplicate passages, keeping the first occurrence of each.

    Returns one row per input row, with ``doc_id``, ``n_words``, the ``shared`` and ``removed`` word spans,
    ``source_ids`` and ``text``. ``shared`` covers all matched passages. A passage is removed from ``text`` if it
    matches an earlier one, whose document is listed in ``source_ids``. Duplicate rows are treated as one document
    and do not match each other.
    """
    matches = find_passage_matches(docs, likeness)
    later = matches.select(
        *DOC_KEY_COLUMNS, span(F.col("start"), F.col("end")).alias("span"), "source_id"
    )
    earlier = matches.select(
        *_SOURCE_KEY_COLUMNS,
        span(F.col("source_start"), F.col("source_end")),
        lit(None),
    )
    matched_spans = later.withColumn("is_later", lit(True)).union(
        earlier.withColumn("is_later", lit(False))
    )
    doc_spans = matched_spans.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("span").alias("shared"),
        collect_set(when(F.col("is_later"), F.col("span"))).alias("removed"),
        array_sort(collect_set("source_id")).alias("source_ids"),
    )
    joined = join_doc_results(select_keyed_text(docs), store(doc_spans)).withColumn(
        "source_ids", coalesce("source_ids", array())
    )
    schema = f"doc_id long, n_words long, shared {SPANS_SCHEMA}, removed {SPANS_SCHEMA}, source_ids array<long>, text string"
    return joined.mapInArrow(_remove_spans, schema)


def find_passage_matches(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return verified matches between passages and their earlier occurrences.

    Each row matches words ``start`` to ``end`` of a document with words ``source_start`` to ``source_end`` of its
    source, identified by ``source_id`` and ``source_key``. The source sorts first by id (nulls last), then by
    position. Matching passages within one document must not overlap by a full shingle. Texts shorter than a passage
    have no matches.
    """
    texts = select_keyed_text(docs)
    # Range partitioning reads its input twice (first to sample the ranges), and recomputing the signatures costs
    # more than materialising them.
    with (
        stored(
            texts.mapInArrow(
                partial(_compute_signatures, likeness=likeness), _RUNS_SCHEMA
            )
        ) as runs,
        adjacent_pairs(runs, "signature", [*_document_order(), "centre"]) as pairs,
    ):
        verified_matches = _verify_candidates(
            texts, store(_candidates(_links(pairs), likeness)), likeness
        )
        unconfirmed_runs = store(
            _find_unconfirmed_runs(pairs, verified_matches, likeness)
        )
    texts_with_runs = join_doc_results(texts, unconfirmed_runs, "inner")
    with stored(
        texts_with_runs.mapInArrow(
            partial(_extract_run_tokens, likeness=likeness), _RUN_TOKENS_SCHEMA
        )
    ) as run_tokens:
        fallback_matches = matches_within_signatures(
            run_tokens, likeness.tokens, likeness.passage_words, likeness.similarity
        )
    return verified_matches.union(fallback_matches)


def _document_order() -> list[Column]:
    return [asc_nulls_last("doc_id"), F.col("text_key")]


def _pair_key_columns() -> list[Column]:
    source_cols = [
        F.col("earlier")[name].alias(alias)
        for name, alias in zip(DOC_KEY_COLUMNS, _SOURCE_KEY_COLUMNS)
    ]
    return [
        *[F.col("later")[name].alias(name) for name in DOC_KEY_COLUMNS],
        *source_cols,
    ]


def _links(pairs: DataFrame) -> DataFrame:
    """Convert pairs of adjacent runs to candidate links.

    The passages starting at words ``first`` to ``last`` may match those at an offset of ``-shift`` in the source.
    """
    first = F.col("later.centre") - F.col("later.before")
    return pairs.select(
        *_pair_key_columns(),
        "later.signature",
        (F.col("later.centre") - F.col("earlier.centre")).alias("shift"),
        first.alias("first"),
        (first + F.col("later.passages") - 1).alias("last"),
    )


def _candidates(links: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the word ranges to verify, each with a unique ``pair`` id.

    Links with the same documents and shift are merged into one range per bucket of twenty passage lengths.
    """
    overlaps_itself = (struct(*DOC_KEY_COLUMNS) == struct(*_SOURCE_KEY_COLUMNS)) & (
        F.col("shift") < likeness.tokens
    )
    bucket = floor(F.col("first") / (20 * likeness.passage_words)).alias("stretch")
    grouped = links.filter(~overlaps_itself).groupBy(
        *DOC_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift", bucket
    )
    return grouped.agg(
        greatest(F.min("first") - likeness.tokens, "shift", lit(0)).alias("from"),
        (F.max("last") + likeness.tokens + likeness.passage_words).alias("to"),
    ).withColumn("pair", monotonically_increasing_id())


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    spans = _fetch_pair_excerpts(texts, candidates).mapInArrow(
        partial(_verify, likeness=likeness), f"pair long, spans {SPANS_SCHEMA}"
    )
    matches = spans.select("pair", inline("spans")).join(candidates, "pair")
    start = F.col("from") + F.col("start")
    end = F.col("from") + F.col("end")
    offset_cols = {
        "start": start,
        "end": end,
        "source_start": start - F.col("shift"),
        "source_end": end - F.col("shift"),
    }
    return store(
        matches.select(
            *DOC_KEY_COLUMNS,
            *_SOURCE_KEY_COLUMNS,
            *[col.alias(name) for name, col in offset_cols.items()],
        )
    )


def _find_unconfirmed_runs(
    pairs: DataFrame, matches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each document's ``runs`` whose signature has a link that is not fully covered by a verified match."""
    link, match = _links(pairs), matches
    join_conditions = [
        *[
            link[name].eqNullSafe(match[name])
            for name in (*DOC_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS)
        ],
        link["shift"] == match["start"] - match["source_start"],
        (match["start"] <= link["first"])
        & (link["last"] + likeness.passage_words <= match["end"]),
    ]
    unconfirmed_signatures = store(
        link.join(match, join_conditions, "left_anti").select("signature").distinct()
    )
    runs = lookup(
        pairs.select(inline(array("earlier", "later"))),
        "text_key",
        unconfirmed_signatures,
        "signature",
        "inner",
    )
    distinct_runs = collect_set(
        struct(
            "signature", (F.col("centre") - F.col("before")).alias("first"), "passages"
        )
    )
    return runs.groupBy(*DOC_KEY_COLUMNS).agg(distinct_runs.alias("runs"))


def _fetch_pair_excerpts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the later and source excerpts for each candidate ``pair``.

    A run has at most two neighbours, so the number of excerpts requested from a document is bounded by its length.
    """

    def select_ranges(key_columns: tuple[str, str], is_source: bool) -> DataFrame:
        range_cols = [
            (F.col(name) - F.col("shift") * int(is_source)).alias(name)
            for name in ("from", "to")
        ]
        return candidates.select(
            *key_columns,
            struct("pair", lit(is_source).alias("is_source"), *range_cols).alias(
                "part"
            ),
        )

    grouped = (
        select_ranges(DOC_KEY_COLUMNS, False)
        .union(select_ranges(_SOURCE_KEY_COLUMNS, True))
        .groupBy(*DOC_KEY_COLUMNS)
    )
    doc_ranges = store(grouped.agg(collect_list("part").alias("parts")))
    excerpts = join_doc_results(texts, doc_ranges, "inner").mapInArrow(
        _extract_excerpts, "pair long, is_source boolean, text binary"
    )
    side_conditions = {"later": ~F.col("is_source"), "source": F.col("is_source")}
    text_cols = [
        F.first(when(cond, F.col("text")), ignorenulls=True).alias(name)
        for name, cond in side_conditions.items()
    ]
    return excerpts.groupBy("pair").agg(*text_cols)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, bounds = _shingle_texts(batch["text"], likeness)
        for band in range(likeness.bands):
            seeds = range(
                band * likeness.hashes_per_band, (band + 1) * likeness.hashes_per_band
            )
            runs = compute_signatures(tokens, bounds, likeness.tokens, seeds)
            rows = row_indices_at(bounds, runs.first)
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}
                | {
                    "signature": runs.signature.view(np.int64),
                    "centre": (runs.centre - bounds[rows]).astype(np.int32),
                    "before": (runs.centre - runs.first).astype(np.int32),
                    "passages": (runs.last - runs.first + 1).astype(np.int32),
                }
            )


def _shingle_texts(
    texts: pa.Array, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_shingles(words.hashes(), words.bounds, likeness.shingle_words)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        (data, bounds), words = flatten_to_bytes(batch["text"]), split_words(
            batch["text"]
        )
        rows = batch["parts"].value_parent_indices().to_numpy()
        parts = batch["parts"].flatten()
        first_word = words.bounds[rows] + parts.field("from").to_numpy()
        last_word = (
            np.minimum(
                words.bounds[rows] + parts.field("to").to_numpy(),
                words.bounds[rows + 1],
            )
            - 1
        )
        starts, ends = (
            bounds[rows] + words.starts[first_word],
            bounds[rows] + words.ends[last_word],
        )
        excerpts = pa.array(
            [data[start:end] for start, end in zip(starts, ends)], pa.binary()
        )
        yield pa.record_batch(
            {
                "pair": parts.field("pair"),
                "is_source": parts.field("is_source"),
                "text": excerpts,
            }
        )


def _verify(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "later"):
        sides = [_shingle_texts(batch[name], likeness) for name in ("later", "source")]
        # Use the shorter length, since either excerpt may be truncated at the end of its document.
        lengths = np.minimum(*[np.diff(side_bounds) for _, side_bounds in sides])
        later, source = (
            tokens[concat_ranges(side_bounds[:-1], lengths)]
            for tokens, side_bounds in sides
        )
        bounds = lengths_to_bounds(lengths)
        is_similar = (
            sliding_jaccard(later, source, bounds, likeness.tokens)
            >= likeness.similarity
        )
        starts = window_starts(bounds, likeness.tokens)[is_similar]
        rows = row_indices_at(bounds, starts)
        spans = merge(
            rows,
            starts - bounds[rows],
            starts - bounds[rows] + likeness.passage_words,
            len(batch),
        )
        yield pa.record_batch({"pair": batch["pair"], "spans": spans})


def _extract_run_tokens(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the ``tokens`` covered by each document's runs, storing overlaps once, and the runs' start ``offsets``."""
    for batch in slice_batches(batches):
        tokens, bounds = _shingle_texts(batch["text"], likeness)
        runs = batch["runs"].flatten()
        rows = batch["runs"].value_parent_indices().to_numpy()
        run_starts = bounds[rows] + runs.field("first").to_numpy()
        is_covered = np.zeros(len(tokens), bool)
        is_covered[
            concat_ranges(
                run_starts, runs.field("passages").to_numpy() + likeness.tokens - 1
            )
        ] = True
        prefix_counts = lengths_to_bounds(is_covered)
        run_bounds = lengths_to_bounds(batch["runs"].value_lengths().to_numpy())
        yield pa.record_batch(
            {name: batch[name] for name in (*DOC_KEY_COLUMNS, "runs")}
            | {
                "offsets": pa.ListArray.from_arrays(
                    run_bounds, prefix_counts[run_starts] - prefix_counts[bounds[rows]]
                ),
                "tokens": pa.ListArray.from_arrays(
                    prefix_counts[bounds], tokens[is_covered].view(np.int64)
                ),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        removed = merge_lists(batch["removed"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "shared": merge_lists(batch["shared"]),
                "removed": removed,
                "source_ids": batch["source_ids"],
                "text": remove_word_spans(batch["text"], words, removed),
            }
        )
