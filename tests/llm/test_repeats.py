import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.samples import documents, edge_case_rows, generate_text, read_sorted_rows
from tillstar.llm.neighbours import adjacent_pairs
from tillstar.llm.queries import repeated_bytes
from tillstar.llm.repeats import remove_repeats


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    expected = brute_force.find_repeated_spans([text for _, text in rows], length)
    result_df = remove_repeats(documents(spark, rows), length, **options)
    assert_rows_equal(
        result_df, [(doc_id, *values) for (doc_id, _), values in zip(rows, expected)]
    )


def test_sample_documents_match_brute_force(spark, medium_tables):
    doc_ids, texts = zip(
        *read_sorted_rows(medium_tables, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (size, spans, remaining_bytes) in zip(
            doc_ids, brute_force.find_repeated_spans(texts, 200)
        )
    ]
    assert_rows_equal(repeated_bytes(spark, medium_tables), expected)


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    below_threshold, at_threshold = (
        generate_text(size, 99).replace("é", "e")[:size] for size in (199, 200)
    )
    threshold_texts = [
        f"{left}{middle}{right}"
        for middle in (below_threshold, at_threshold)
        for left, right in ("ab", "cd")
    ]
    multibyte_boundary_texts = [
        f"{letter}{generate_text(8, 60)}{letter}" for letter in "éè"
    ]
    cross_document_texts = [at_threshold[:100], at_threshold[100:]]
    assert_matches_brute_force(
        spark,
        [
            *edge_case_rows(),
            *enumerate(
                threshold_texts + multibyte_boundary_texts + cross_document_texts, 20
            ),
        ],
        200,
    )


@pytest.mark.parametrize(("length", "crowd"), [(1, 1000), (13, 1000), (16, 6), (40, 6)])
def test_highly_repetitive_texts_match_brute_force(spark, scattered, length, crowd):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab\0", k=rng.randint(1, length))) for _ in range(12)
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) + chr(200 + i)
        for i in range(25)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), length, crowd=crowd)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_pairs_adjacent_rows_when_hot_key_spans_partitions(spark, scattered):
    skewed_df = spark.range(600).selectExpr("greatest(id, 499) AS key", "id")
    with adjacent_pairs(skewed_df, "key", ["id"]) as pairs_df:
        assert_rows_equal(
            pairs_df.select("earlier.id", col("later.id").alias("next")),
            [(n, n + 1) for n in range(499)],
        )
        rows_per_file_df = (
            spark.read.parquet(*pairs_df.inputFiles())
            .groupBy("_metadata.file_name")
            .count()
        )
        assert max(count for _, count in collect_rows(rows_per_file_df)) < 200
