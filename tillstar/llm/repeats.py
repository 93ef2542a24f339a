"""Exact substring deduplication across a corpus, using the suffix order from a prefix-free parse.

Spark sorts one row per phrase, rather than one per byte, by the text that follows it. This resolves most phrases:

- A phrase with a unique core has no repeated windows.
- A phrase whose full context is duplicated has only repeated windows. Exact duplicates are resolved here, however
  many there are. This is the only decision that relies on hashes: the core and context hashes must both match.

The remaining phrases occur where texts that share a core diverge. Only their bytes are fetched, and their windows
are sorted by combining the suffix arrays of the dictionary and the parse.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)

from tillstar.llm.arrays import changes, flatten_to_bytes, run_bounds, slice_batches
from tillstar.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_text,
    store,
    stored,
    join_doc_results,
)
from tillstar.llm.neighbours import adjacent_pairs
from tillstar.llm.prefix_free import PrefixFreeParser
from tillstar.llm.spans import SPANS_SCHEMA, remove_byte_spans, merge, merge_lists, span
from tillstar.operators.joins import lookup

MIN_REPEAT_BYTES = 200
# Maximum contexts per core sorted within one task. Larger cores are hot keys, whose windows Spark sorts instead.
HOT_CORE_THRESHOLD = 10_000

_PHRASES_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, core long, context long, start int, windows int, lead int"
)
_CONTEXTS_SCHEMA = f"{DOC_KEY_SCHEMA}, core long, start int, lead int, bytes binary"


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, crowd: int = HOT_CORE_THRESHOLD
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes per row.

    A byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere in the input,
    including overlapping occurrences in the same document. All occurrences are removed, so duplicate rows lose
    their entire text. Matches never cross document boundaries, and texts shorter than ``length`` are unchanged.
    Spans are UTF-8 byte offsets, and ``kept`` is binary because a span boundary may fall inside a character.
    ``crowd`` is the number of contexts above which a core is treated as a hot key.
    """
    parser = PrefixFreeParser(length)
    texts = select_keyed_text(docs)
    phrases = texts.mapInArrow(partial(_parse_phrases, parser=parser), _PHRASES_SCHEMA)
    with adjacent_pairs(
        phrases, "core", ["context", *DOC_KEY_COLUMNS, "start"]
    ) as pairs:
        is_duplicate = col("earlier.context") == col("later.context")
        full_repeats = _explode_pairs(pairs.filter(is_duplicate)).select(
            *DOC_KEY_COLUMNS, _windows_span(col("windows"), length)
        )
        with stored(
            _fetch_contexts(texts, _explode_pairs(pairs.filter(~is_duplicate)), length)
        ) as contexts:
            all_repeats = full_repeats.union(
                _find_partial_repeats(contexts, parser, crowd)
            )
            spans = store(
                all_repeats.groupBy(*DOC_KEY_COLUMNS).agg(
                    collect_set("span").alias("spans")
                )
            )
    texts_with_spans = join_doc_results(texts, spans).select("doc_id", "text", "spans")
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {SPANS_SCHEMA}, kept binary"
    )


def _explode_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(inline(array("earlier", "later")))


def _windows_span(n_windows: Column, length: int) -> Column:
    return span(col("start"), col("start") + n_windows + length - 1).alias("span")


def _fetch_contexts(texts: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    phrase_set = collect_set(struct("core", "start", "lead", "windows")).alias(
        "phrases"
    )
    phrases_by_doc = store(phrases.groupBy(*DOC_KEY_COLUMNS).agg(phrase_set))
    return join_doc_results(texts, phrases_by_doc, "inner").mapInArrow(
        partial(_extract_contexts, length=length), _CONTEXTS_SCHEMA
    )


def _find_partial_repeats(
    contexts: DataFrame, parser: PrefixFreeParser, crowd: int
) -> DataFrame:
    """Return the document key and ``span`` of each repeat in ``contexts``, which must already be materialized."""
    hot_cores = store(contexts.groupBy("core").count().filter(col("count") > crowd))
    with_counts = lookup(contexts, "text_key", hot_cores, "core")
    partitioned = (
        with_counts.filter(col("count").isNull())
        .drop("count")
        .repartition("core")
        .sortWithinPartitions("core")
    )
    context_spans = partitioned.mapInArrow(
        partial(_find_repeated_windows, parser=parser),
        f"{DOC_KEY_SCHEMA}, spans {SPANS_SCHEMA}",
    )
    repeats = context_spans.select(*DOC_KEY_COLUMNS, explode("spans").alias("span"))
    if hot_cores.isEmpty():
        return repeats
    return repeats.union(
        _find_hot_core_repeats(
            with_counts.filter(col("count").isNotNull()), parser.length
        )
    )


def _find_hot_core_repeats(contexts: DataFrame, length: int) -> DataFrame:
    offsets = contexts.withColumn(
        "offset", explode(sequence(lit(0), F.length("bytes") - length))
    )
    window_hash = unhex(sha2(substring("bytes", col("offset") + 1, length), 256)).alias(
        "window"
    )
    windows = offsets.select(
        *DOC_KEY_COLUMNS, (col("start") + col("offset")).alias("start"), window_hash
    )
    with adjacent_pairs(windows, "window", [*DOC_KEY_COLUMNS, "start"]) as pairs:
        return store(
            _explode_pairs(pairs).select(
                *DOC_KEY_COLUMNS, _windows_span(lit(1), length)
            )
        )


def _parse_phrases(
    batches: Iterator[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows, columns = parser.parse(batch["text"])
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS} | columns
        )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, bounds = flatten_to_bytes(batch["text"])
        rows, phrases = (
            batch["phrases"].value_parent_indices().to_numpy(),
            batch["phrases"].flatten(),
        )
        starts = bounds[rows] + phrases.field("start").to_numpy()
        ends = starts + phrases.field("windows").to_numpy() + length - 1
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in DOC_KEY_COLUMNS}
            | {name: phrases.field(name) for name in ("core", "start", "lead")}
            | {
                "bytes": pa.array(
                    [data[start:end] for start, end in zip(starts, ends)], pa.binary()
                )
            }
        )


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_core(slice_batches(batches, "bytes")):
        group_ids = np.cumsum(changes(batch["core"].to_numpy()))
        rows, offsets = parser.repeated_windows(
            group_ids, batch["bytes"], batch["lead"].to_numpy()
        )
        starts = batch["start"].to_numpy()[rows] + offsets
        spans = merge(rows, starts, starts + parser.length, len(batch))
        yield batch.select(DOC_KEY_COLUMNS).append_column("spans", spans)


def _rebatch_by_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same core are in one batch."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_core_start = run_bounds(batch["core"].to_numpy())[-2]
        if last_core_start:
            yield batch[:last_core_start]
        pending = batch[last_core_start:]
    if pending is not None:
        yield pending


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"]
        spans = merge_lists(batch["spans"])
        sizes = np.diff(flatten_to_bytes(texts)[1])
        remaining = remove_byte_spans(texts, spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "spans": spans,
                "kept": remaining,
            }
        )
