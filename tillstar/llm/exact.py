"""Exact deduplication as a stateful stream over a directory of incoming Parquet files.

Texts are duplicates if they are identical after removing ASCII whitespace. The RocksDB state store has no
watermark or timeout, and maps the digest of every text seen to the id and locator (file and row) of its first
occurrence. A document with a known digest is compared byte for byte with that first occurrence, so a hash
collision cannot merge different texts. Every result is recorded in a ledger, a plain Parquet table with one
``batch=N`` partition per micro-batch.

The state is a streaming aggregation, so each task partially aggregates its duplicates before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstar.llm.documents import (
    broadcast_if_small,
    doc_id,
    store,
    stored,
    text_or_empty,
    join_entries,
)
from tillstar.sources.files import drafted_folder, exists, list_names
from tillstar.sources.literals import create_literal_df
from tillstar.sources.scratch import create_scratch_dir
from tillstar.streaming.feeds import get_rocksdb_state_conf, run_stream

DOCUMENTS_SCHEMA = "doc_id long, text string"
LOCATOR_COLUMNS = ["file", "row"]
# ``is_copy`` marks a duplicate of ``first_id``. If only the digests match, ``collision`` holds the normalised text.
LEDGER_SCHEMA = "file long, row long, doc_id long, digest string, n_chars int, first_id long, is_copy boolean, collision string"
WHITESPACE = " \t\n\v\f\r"

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def update_ledger(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Append the documents added to ``source`` since the last run to the ledger, and return the full ledger.

    State and ledger are stored under ``target``, and an interrupted run resumes without writing a row twice. If
    ``every`` is set, the stream keeps running. Source files must not be moved, because locators reference them. Each
    batch rereads the earlier files in which it matches a digest, so a few large batches are cheaper than many small ones.
    """
    ledger_path = f"{target}/ledger"
    if not all(name.startswith("batch=") for name in list_names(spark, ledger_path)):
        raise FileExistsError(
            f"{ledger_path} holds something other than batches and is left as it is"
        )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    parent_dir, separator, name = source.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(DOCUMENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    new_docs = reader.parquet(f"{parent_dir}{separator}{{{name}}}").select(
        *_locator_columns(),
        "doc_id",
        digest(_normalised_text()).alias("digest"),
        length(text_or_empty()).alias("n_chars"),
    )
    state_entry = struct(
        "seen_at", col("doc_id").isNull().alias("unnamed"), "doc_id", *LOCATOR_COLUMNS
    )
    state = (
        new_docs.withColumn("seen_at", current_timestamp())
        .groupBy("digest")
        .agg(F.min(state_entry).alias("first"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch is what updates the state store, so do it even if the ledger already has this batch.
        with stored(batch) as batch_df:
            if not exists(spark, path := f"{ledger_path}/batch={batch_id}"):
                _write_verified_batch(batch_df, source, path)

    conf = get_rocksdb_state_conf(spark) | {
        "spark.sql.streaming.stateStore.unloadOnCommit": str(every is None).lower()
    }
    run_stream(
        new_docs.unionByName(state, allowMissingColumns=True),
        target,
        process_batch,
        every,
        "update",
        conf,
    )
    if not list_names(spark, ledger_path):
        return create_literal_df(spark, [], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).drop("batch")


def duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Return the locator, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each ledger row.

    Each group keeps the row with the most characters, breaking ties by smallest id, nulls last.
    Fully identical rows all count towards ``group_size``, and exactly one row per group is kept.
    """
    keyed_rows = ledger.withColumn(
        "content", concat_ws(":", "digest", "collision")
    ).withColumn("at", struct(*LOCATOR_COLUMNS))
    sort_key = struct(
        (-col("n_chars")).alias("brevity"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "at",
    )
    groups = store(
        keyed_rows.groupBy("content").agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
    )
    return join_entries(keyed_rows, "at", groups, "content").select(
        *LOCATOR_COLUMNS,
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("at") == col("best.at")).alias("kept"),
        "digest",
    )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the :func:`duplicate_groups` of a Parquet file or directory, using fresh streaming state."""
    return duplicate_groups(
        update_ledger(spark, source, create_scratch_dir(spark, "exact"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row per duplicate group and preserving all columns."""
    spark = docs.sparkSession
    source = f"{create_scratch_dir(spark, 'arrivals')}/documents"
    staged = docs.select(
        doc_id(),
        col("text").cast("string"),
        struct("*").dropFields("text").alias("others"),
    )
    staged.write.parquet(source)
    duplicates = store(
        find_exact_duplicates(spark, source)
        .filter(~col("kept"))
        .select(*LOCATOR_COLUMNS)
    )
    source_docs = (
        spark.read.schema(staged.schema)
        .parquet(source)
        .select(*_locator_columns(), "text", "others")
    )
    deduped = source_docs.join(
        broadcast_if_small(duplicates), LOCATOR_COLUMNS, "left_anti"
    )
    return deduped.select(
        *[
            deduped["text"] if name == "text" else deduped["others"][name].alias(name)
            for name in docs.columns
        ]
    )


def _write_verified_batch(batch: DataFrame, source: str, path: str) -> None:
    """Check a micro-batch for hash collisions and write it to the ledger.

    The batch contains both the new documents and the state entries for their digests (rows with a non-null ``first``).
    """
    state_entries = batch.filter(col("first").isNotNull()).select("digest", "first")
    new_docs = batch.filter(col("first").isNull()).drop("first")
    is_candidate = struct(*LOCATOR_COLUMNS) != struct("first.file", "first.row")
    with stored(join_entries(new_docs, "row", state_entries, "digest")) as joined:
        candidates = joined.filter(is_candidate)
        originals = candidates.select(
            "first.file", "first.row", "digest", lit(True).alias("is_first")
        ).distinct()
        with (
            stored(
                originals.union(
                    candidates.select(*LOCATOR_COLUMNS, "digest", lit(False))
                )
            ) as locators,
            stored(_fetch_texts(locators, source)) as texts,
            drafted_folder(batch.sparkSession, path) as staging_path,
        ):
            verified = joined.join(
                _find_hash_collisions(texts), LOCATOR_COLUMNS, "left"
            )
            result_columns = {
                "first_id": col("first.doc_id"),
                "is_copy": is_candidate & col("collision").isNull(),
            }
            verified.withColumns(result_columns).to(
                StructType.fromDDL(LEDGER_SCHEMA)
            ).write.parquet(staging_path)


def _fetch_texts(locators: DataFrame, source: str) -> DataFrame:
    """Add the normalised ``text`` to materialized locators, reading only the files they reference."""
    file_hashes = [row["file"] for row in locators.select("file").distinct().collect()]
    source_docs = (
        locators.sparkSession.read.schema(DOCUMENTS_SCHEMA)
        .parquet(source)
        .select(*_locator_columns(), "text")
    )
    matched = source_docs.filter(col("file").isin(file_hashes)).join(
        broadcast_if_small(locators), LOCATOR_COLUMNS
    )
    return matched.withColumn("text", _normalised_text())


def _find_hash_collisions(texts: DataFrame) -> DataFrame:
    originals = texts.filter("is_first").select(
        "digest", col("text").alias("first_text")
    )
    text_pairs = join_entries(
        texts.filter(~col("is_first")), "row", originals, "digest"
    )
    return text_pairs.filter(col("text") != col("first_text")).select(
        *LOCATOR_COLUMNS, col("text").alias("collision")
    )


def _normalised_text() -> Column:
    """Remove ASCII whitespace. Literal replacements operate on bytes and are several times faster than one regex."""
    text = text_or_empty()
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def _locator_columns() -> list[Column]:
    """Return the file hash and row index. The hash omits the URI scheme, which streaming and batch reads format differently."""
    path = regexp_replace("_metadata.file_path", "^[^:/]+:/+", "")
    return [xxhash64(path).alias("file"), col("_metadata.row_index").alias("row")]
