import pytest

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.samples import (
    assert_filtered_rows,
    assert_matches_sql_file,
    documents,
    edge_case_rows,
    generate_text,
)
from tillstar.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillstar.llm.queries import benchmark_contamination
from tillstar.sources.literals import create_literal_df

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark items.
QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK = [
    *[
        (10, QUESTION),
        (10, QUESTION),
        (9, f"Say: {QUESTION}"),
        (1, "WORD"),
        (2, "ha " * 25),
        (3, generate_text(3, 70)),
    ],
    *[
        (4, None),
        (5, ""),
        (6, "?!"),
        (None, generate_text(2, 12)),
        (7, "found nowhere"),
        (8, "ha ha ha"),
    ],
]


def test_sample_documents_match_reference_sql(spark, medium_tables):
    assert_matches_sql_file(
        benchmark_contamination(spark, medium_tables),
        medium_tables,
        "benchmark_contamination",
    )


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_edge_cases_match_brute_force_for_any_block_size(spark, scattered, block_bytes):
    split_question_rows = [(20, QUESTION[:23]), (21, QUESTION[24:])]
    rows = [
        *edge_case_rows(),
        *split_question_rows,
        (22, QUESTION.upper().replace(" ", ",\n") + " and " + QUESTION[4:-7]),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        create_literal_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = brute_force.contamination([text for _, text in rows], BENCHMARK)
    assert_rows_equal(
        result_df.drop("text_key"),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )


def test_removes_contaminated_spans_or_drops_documents(spark):
    clean_rows = [(1, "shares an id"), (2, None), (None, "")]
    docs = documents(
        spark, [*clean_rows, (1, f"Été: {QUESTION.title()}!"), *[(None, QUESTION)] * 2]
    )
    benchmark_df = create_literal_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    assert_filtered_rows(
        remove_contaminated_spans(docs, benchmark_df),
        [*clean_rows, (1, "Été: !"), (None, ""), (None, "")],
    )
    assert_filtered_rows(drop_contaminated(docs, benchmark_df), clean_rows)


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), create_literal_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, QUESTION), (2, None)]),
        create_literal_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert_rows_equal(result_df.drop("text_key"), [(1, 12, [], []), (2, 0, [], [])])
