"""Queries that run the corpus operators with default parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillstar.llm import (
    decontamination,
    exact,
    extraction,
    licenses,
    passages,
    pii,
    quality,
    repeats,
    simhash,
)
from tillstar.llm.attention import AttentionModel
from tillstar.llm.pii_patterns import PII_KINDS
from tillstar.llm.spans import total_span_length
from tillstar.llm.tokenizing import encode_documents, load_model


def read_table(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extraction.extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_model(spark: SparkSession, source_dir: str) -> AttentionModel:
    """Train the quality model on the labelled documents, holding out a third of them."""
    return quality.fit_quality_model(
        read_table(spark, source_dir),
        read_table(spark, source_dir, "labels").filter(~_is_held_out()),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of each document. ``held_out`` flags the documents excluded from training."""
    scores = quality.score_quality(
        read_table(spark, source_dir), quality_model(spark, source_dir)
    )
    predicted = (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items match."""
    findings = decontamination.find_contamination(
        read_table(spark, source_dir), read_table(spark, source_dir, "benchmark")
    )
    return findings.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        _array_length("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes. ``score`` is the best match score, or 0 with no match."""
    scanned = licenses.scan_licenses(read_table(spark, source_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["is_base"])
    ).select(
        "doc_id",
        "n_words",
        _array_length("base").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(array_sort(array_distinct("matches.label")), ",").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of its near-duplicate component."""
    groups = simhash.simhash_groups(read_table(spark, source_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect PII in each document, using both regex patterns and a tagger trained on this corpus."""

    def format_findings(column: str) -> Column:
        return array_join(
            transform(column, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_findings(kind: str) -> Column:
        return _array_length(F.filter("base", lambda x: x.kind == kind)).alias(
            f"n_{kind}"
        )

    docs = read_table(spark, source_dir)
    findings = pii.find_personal_data(docs, pii.fit_tagger(pii.label_by_patterns(docs)))
    digest = sha2(format_findings("base"), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_findings, PII_KINDS),
        digest,
        format_findings("spans").alias("spans"),
    )


def piece_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, and flag whether they round-trip to the original text."""
    return with_token_counts(read_table(spark, source_dir))


def with_token_counts(docs: DataFrame) -> DataFrame:
    encoded = encode_documents(docs, load_model())
    return encoded.select(
        "doc_id",
        _array_length("token_ids").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier passages from each document, and count the shared and removed words."""
    return passages.remove_repeated_passages(read_table(spark, source_dir)).select(
        "doc_id",
        "n_words",
        (size("shared") > 0).alias("has_duplicate"),
        total_span_length("shared").alias("n_shared"),
        total_span_length("removed").alias("n_removed"),
        _array_length("removed").alias("n_spans"),
        "source_ids",
        "text",
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove long duplicate substrings from each document, and report removal counts and a hash of the remainder."""
    return repeats.remove_repeats(read_table(spark, source_dir)).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        _array_length("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    groups = exact.find_exact_duplicates(spark, f"{source_dir}/documents.parquet")
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _array_length(column: str | Column) -> Column:
    return size(column).cast("long")
