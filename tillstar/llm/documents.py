"""Document keys and helpers for joining results back to documents.

Ids may be null or duplicated, so a document is keyed by its id and a hash of its text. Rows with the same
composite key are treated as the same document and get the same result.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from tillstar.operators.joins import (
    JoinSide,
    join_group_metrics,
    fits_broadcast,
    salted_join,
)
from tillstar.operators.skew import hot_keys
from tillstar.session import overridden
from tillstar.sources.scratch import materialize, materialized

DOC_KEY_COLUMNS = ("doc_id", "text_key")
DOC_KEY_SCHEMA = "doc_id long, text_key long"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB instead of 64 MB, unless the session already sets a limit."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY, spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) or "4m"
    )


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def doc_key_columns() -> list[Column]:
    return [doc_id(), xxhash64(col("text").cast("string")).alias("text_key")]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(*doc_key_columns(), text_or_empty())


def join_doc_results(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join keyed rows to materialized per-document results, which grow with the corpus and so are not broadcast.

    Since neither side is an aggregate, Spark can split the skewed partition of a heavily duplicated document.
    """
    return join_group_metrics(rows, results.hint("merge"), DOC_KEY_COLUMNS, how)


def join_entries(
    rows: DataFrame, row_id: str, entries: DataFrame, key: str
) -> DataFrame:
    """Join materialized rows to one entry per key, salting hot keys. Entries grow with the corpus, so both sides shuffle."""
    return salted_join(
        JoinSide(rows, hot_keys(rows, key), row_id),
        JoinSide(entries.hint("merge")),
        key,
    )


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the materialized ``doc_keys`` table, preserving all columns."""
    return _filter_by_doc_keys(docs, doc_keys, "left_semi")


def without(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    return _filter_by_doc_keys(docs, doc_keys, "left_anti")


def _filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(*doc_key_columns(), struct("*").alias("row"))
    return join_group_metrics(
        keyed_docs,
        broadcast_if_small(doc_keys.select(*DOC_KEY_COLUMNS)),
        DOC_KEY_COLUMNS,
        how,
    ).select("row.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared scratch directory and clean up its shuffle files."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`store`, for a temporary result that is only needed inside the ``with`` block."""
    with ExitStack() as stack:
        with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            materialized_df = stack.enter_context(materialized(rows))
        yield materialized_df
