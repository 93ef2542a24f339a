"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal, collect_rows
from tillstar.llm.statements import statement
from tillstar.sources.literals import create_literal_df

# Names that collide with the operators' internal columns or need special handling in Spark.
CONFLICTING_COLUMNS = [
    *(
        "text_key",
        "row",
        "file",
        "digest",
        "spans",
        "score",
        "count",
        "fingerprint",
        "root",
        "first",
        "others",
    ),
    *(
        "is_first",
        "kept",
        "n_words",
        "label",
        "quality",
        "token_ids",
        "_metadata",
        "_group_doc_id",
        "a.b c",
    ),
]


def generate_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus é van dor pel ni sha go ber ul fi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choice([*[""] * 12, ",", ".", ".\n"])
        for _ in range(words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null and empty texts, null and duplicate ids, duplicate rows, ties, periodic and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (None, None),
        (None, generate_text(1, 80)),
        (4, generate_text(1, 80)),
        *[(5, generate_text(2, 90))] * 3,
        (6, generate_text(3, 70)),
        (6, generate_text(4, 70)),
        (-7, "ÀB\0c \xa0d\x1ce 😀 İK"),
        (2**62, "word"),
        (8, "a" * 700),
        (9, "ha " * 300),
        (10, "ha " * 120 + generate_text(5, 30)),
        (11, generate_text(6, 200_000) + " " + generate_text(3, 70)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the ``CONFLICTING_COLUMNS``."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.select(
        "*",
        *[
            lit(name if len(name) % 2 else None).cast("string").alias(name)
            for name in CONFLICTING_COLUMNS
        ],
    )


def read_sorted_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(
            pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
        )
    )


def assert_filtered_rows(
    filtered_df: DataFrame, expected_rows: Iterable[Sequence]
) -> None:
    """Assert that a filter returned exactly the expected rows and left all columns unchanged."""
    expected_df = documents(filtered_df.sparkSession, expected_rows)
    assert filtered_df.dtypes == expected_df.dtypes
    assert_rows_equal(filtered_df, expected_df)


def assert_matches_sql_file(df: DataFrame, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(statement(query_name)).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_rows(expected))
