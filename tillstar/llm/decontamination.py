"""Detect and remove benchmark contamination in training documents.

Each task builds FM-indexes over shards of the documents it reads, so no text is shuffled. Benchmark windows
(word n-grams) are looked up in every shard by backward search, and their occurrences are merged into word spans.
The benchmark is sent to the executors in size-limited blocks, with one pass over the index per block.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    octet_length,
    struct,
)

from tillstar.llm.arrays import concat_ranges, slice_batches, slice_by_size
from tillstar.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    doc_key_columns,
    store,
    stored,
    join_doc_results,
    without,
)
from tillstar.llm.fm_index import INDEX_SCHEMA, FMIndex, build_index
from tillstar.llm.spans import SPANS_SCHEMA, remove_word_spans, merge, merge_lists
from tillstar.llm.words import split_words
from tillstar.operators.joins import union_by_name

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

_SHARDS_SCHEMA = f"doc_id array<long>, text_key array<long>, {INDEX_SCHEMA}"
_CONTAMINATION_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
)


class _BenchmarkWindows(NamedTuple):
    """Windows to search for, each with its start and length in ``spellings`` and its item's index in ``item_ids``."""

    spellings: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words``, contaminated word ``spans`` and sorted ``item_ids`` for each row.

    A window is ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole
    item if it is shorter. A word is contaminated if it falls within any occurrence of a window. Items with no words
    are ignored, items with a null id match but are omitted from ``item_ids``, and duplicate items count once.
    """
    benchmark_bytes = (
        _distinct_benchmark_items(benchmark).agg(F.sum(octet_length("text"))).first()[0]
        or 0
    )
    if benchmark_bytes <= block_bytes:
        # Only one pass is needed, so search each shard on the worker that builds it instead of materializing it.
        return _search_benchmark(
            select_keyed_text(docs),
            _index_batches,
            benchmark,
            window_words,
            block_bytes,
        )
    with stored(build_index_shards(docs)) as shards:
        return search_index(shards, benchmark, window_words, block_bytes)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no benchmark match, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window_words)
    return without(
        docs,
        store(
            contamination.filter(F.size("spans") > 0)
            .select(*DOC_KEY_COLUMNS)
            .distinct()
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows and columns. Null text stays null."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = [
            remove_word_spans(
                texts[rows], split_words(texts[rows]), merge_lists(spans[rows])
            )
            for rows in slice_by_size(texts)
        ]
        return pa.concat_arrays(chunks)

    contamination = find_contamination(docs, benchmark, window_words)
    hits = store(
        contamination.filter(F.size("spans") > 0)
        .select(*DOC_KEY_COLUMNS, "spans")
        .distinct()
    )
    joined = join_doc_results(
        docs.select(*doc_key_columns(), struct("*").alias("row")), hits
    )
    return joined.select(
        col("row").withField("text", remove_spans("row.text", "spans")).alias("row")
    ).select("row.*")


def build_index_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per shard with its document keys and FM-index. Save the result to reuse it across benchmarks."""
    return select_keyed_text(docs).mapInArrow(
        partial(_index_batches, shard_bytes=shard_bytes), _SHARDS_SCHEMA
    )


def search_index(
    shards: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run :func:`find_contamination` on the output of :func:`build_index_shards`, without needing the source text."""
    return _search_benchmark(shards, iter, benchmark, window_words, block_bytes)


def _search_benchmark(
    df: DataFrame,
    to_shards: Callable,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    def search_block(block: list) -> DataFrame:
        return store(
            df.mapInArrow(
                lambda batches: _search_batches(
                    to_shards(batches), block, window_words
                ),
                _CONTAMINATION_SCHEMA,
            )
        )

    block_results = [
        search_block(block) for block in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    hits_by_doc = (
        union_by_name(block_results)
        .filter(F.size("spans") > 0)
        .groupBy(*DOC_KEY_COLUMNS)
    )
    hits = hits_by_doc.agg(
        arrow_udf(merge_lists, SPANS_SCHEMA)(flatten(collect_set("spans"))).alias(
            "spans"
        ),
        array_sort(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    contamination = join_doc_results(
        block_results[0].select(*DOC_KEY_COLUMNS, "n_words"), store(hits)
    )
    return contamination.withColumns(
        {name: coalesce(array_compact(name), array()) for name in ("spans", "item_ids")}
    )


def _distinct_benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string").cast("binary")
    )
    return items.filter(octet_length("text") > 0).distinct()


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one block of items. A block exceeds ``block_bytes`` only if it holds a single oversized item."""
    block, size = [], 0
    for item_id, text in _distinct_benchmark_items(benchmark).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text)
    yield block


def _build_windows(
    block: list[tuple[str | None, bytes]], window_words: int
) -> _BenchmarkWindows:
    words = split_words(pa.array([text for _, text in block], pa.binary()))
    word_counts = np.diff(words.bounds)
    window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
    item_indices = np.repeat(np.arange(len(block)), window_counts)
    item_ids = pa.array([item_id for item_id, _ in block], pa.string())
    lengths = np.minimum(word_counts, window_words)[item_indices]
    return _BenchmarkWindows(
        words.spellings,
        concat_ranges(words.bounds[:-1], window_counts),
        lengths,
        item_indices,
        item_ids,
    )


def _index_batches(
    batches: Iterator[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    for shard in slice_batches(batches, limit=shard_bytes):
        doc_keys = {
            name: pa.ListArray.from_arrays([0, len(shard)], shard[name])
            for name in DOC_KEY_COLUMNS
        }
        yield pa.record_batch(doc_keys | build_index(split_words(shard["text"])))


def _search_batches(
    batches: Iterator[pa.RecordBatch], block: list, window_words: int
) -> Iterator[pa.RecordBatch]:
    windows = _build_windows(block, window_words)
    for batch in batches:
        for row in range(len(batch)):
            yield _search_shard(batch.slice(row, 1), windows)


def _search_shard(shard: pa.RecordBatch, windows: _BenchmarkWindows) -> pa.RecordBatch:
    index = FMIndex(shard)
    n_words = index.word_counts()
    range_starts, counts = index.search(
        windows.spellings, windows.starts, windows.lengths
    )

    # Identical windows match the same suffix array range, so deduplicate them and locate each phrase once.
    matched = np.flatnonzero(counts)
    phrases, window_phrases = np.unique(
        np.stack([range_starts, counts, windows.lengths])[:, matched],
        axis=1,
        return_inverse=True,
    )
    range_starts, counts, lengths = phrases
    doc_indices, starts = index.locate(concat_ranges(range_starts, counts))
    hit_phrases = np.repeat(np.arange(len(counts)), counts)
    spans = merge(doc_indices, starts, starts + lengths[hit_phrases], len(n_words))

    doc_indices, items = _join_hits_to_items(
        _distinct_pairs(doc_indices, hit_phrases),
        _distinct_pairs(window_phrases, windows.items[matched]),
    )
    item_bounds = np.searchsorted(doc_indices, np.arange(len(n_words) + 1))
    item_ids = pa.ListArray.from_arrays(item_bounds, windows.item_ids.take(items))
    doc_keys = {name: shard[name].flatten() for name in DOC_KEY_COLUMNS}
    return pa.record_batch(
        doc_keys | {"n_words": n_words, "spans": spans, "item_ids": item_ids}
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs in sorted order."""
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _join_hits_to_items(
    hits: tuple[np.ndarray, ...], phrase_items: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Join (document, phrase) pairs to sorted (phrase, item) pairs and return the distinct (document, item) pairs."""
    (doc_indices, hit_phrases), (item_phrases, items) = hits, phrase_items
    low = np.searchsorted(item_phrases, hit_phrases, "left")
    high = np.searchsorted(item_phrases, hit_phrases, "right")
    return _distinct_pairs(
        np.repeat(doc_indices, high - low), items[concat_ranges(low, high - low)]
    )
