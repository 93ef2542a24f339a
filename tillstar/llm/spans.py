"""Utilities for merging half-open ``[start, end)`` spans and removing them from text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, struct

from tillstar.llm.words import Words

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def total_span_length(spans: str) -> Column:
    """Return the total length of an array of merged spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merge(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    """Merge each row's overlapping or adjacent spans into a sorted list of disjoint spans."""
    start_keys, end_keys = (
        np.sort(rows.astype(np.int64) << 32 | offsets) for offsets in (starts, ends)
    )
    is_gap = np.ones(len(start_keys) + 1, bool)
    is_gap[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_gap[:-1]]
    end_keys = end_keys[is_gap[1:]]
    merged = pa.StructArray.from_arrays(
        [start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(start_keys >> 32, np.arange(row_count + 1)), merged
    )


def merge_lists(spans: pa.Array) -> pa.Array:
    """Merge the spans in each list, treating null lists as empty."""
    flat = spans.flatten()
    counts = spans.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(spans)), counts)
    return merge(
        rows, flat.field("start").to_numpy(), flat.field("end").to_numpy(), len(spans)
    )


def remove_byte_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove merged byte spans from each text and return the remaining bytes."""
    flat = spans.flatten()
    return _remove_ranges(
        texts, spans, flat.field("start").to_numpy(), flat.field("end").to_numpy()
    )


def remove_word_spans(texts: pa.Array, words: Words, spans: pa.ListArray) -> pa.Array:
    """Remove merged word spans from each text, deleting everything from a span's first word through its last."""
    flat = spans.flatten()
    row_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
    first = row_offsets + flat.field("start").to_numpy()
    last = row_offsets + flat.field("end").to_numpy() - 1
    return _remove_ranges(texts, spans, words.starts[first], words.ends[last]).cast(
        pa.string()
    )


def _remove_ranges(
    texts: pa.Array, spans: pa.ListArray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    result = texts.cast(pa.binary()).to_numpy(False)
    bounds = spans.offsets.to_numpy() - spans.offsets[0].as_py()
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        result[row] = b"".join(
            result[row][start:end]
            for start, end in zip([0, *ends[row_slice]], [*starts[row_slice], None])
        )
    return pa.array(result, pa.binary())
