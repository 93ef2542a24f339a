from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_filtered_rows,
    assert_matches_sql_file,
    documents,
    edge_case_rows,
)
from tillstar.llm import exact
from tillstar.llm.exact import drop_exact_duplicates, duplicate_groups, update_ledger
from tillstar.llm.queries import exact_copies
from tillstar.sources.files import drafted_folder


def write_feed_file(base_dir, name: str, rows: dict[int, str]) -> str:
    (base_dir / "a feed").mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": list(rows), "text": list(rows.values())}),
        base_dir / f"a feed/{name}.parquet",
    )
    return f"{base_dir}/a feed"


def test_sample_documents_match_reference_sql(spark, medium_tables):
    assert_matches_sql_file(
        exact_copies(spark, medium_tables), medium_tables, "exact_copies"
    )


@pytest.mark.parametrize("recorded", [True, False])
def test_state_recovers_after_failure_and_deduplicates_across_batches(
    spark, tmp_path, monkeypatch, recorded
):
    @contextmanager
    def write_then_fail(*args):
        with drafted_folder(*args) as staging_dir:
            yield staging_dir
            if not recorded:
                raise OSError("stopped for the test")
        raise OSError("stopped for the test")

    source = write_feed_file(tmp_path, "first", {5: "a b", 6: "c"})
    target = f"{tmp_path}/target"
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(exact, "drafted_folder", write_then_fail)
        update_ledger(spark, source, target)
    write_feed_file(tmp_path, "second", {1: "a\n\nb", 2: "d", 3: "d", 7: "c"})
    ledger_df = update_ledger(spark, source, target)
    expected = [
        (5, 5, False),
        (6, 6, False),
        (1, 5, True),
        (2, 2, False),
        (3, 2, True),
        (7, 6, True),
    ]
    assert_rows_equal(ledger_df.select("doc_id", "first_id", "is_copy"), expected)
    assert_rows_equal(
        duplicate_groups(ledger_df).filter("kept").select("doc_id", "group_size"),
        [(1, 2), (2, 2), (6, 2)],
    )
    assert "RocksDB" in (tmp_path / "target/checkpoint/offsets/0").read_text()


def test_hash_collisions_do_not_merge_different_texts(spark, tmp_path, scattered):
    for name, rows in {
        "first": {1: "aa", 2: "bb", 3: "a a"},
        "second": {4: "b b", 5: "aa", 6: "cc"},
    }.items():
        source = write_feed_file(tmp_path, name, rows)
        ledger_df = update_ledger(
            spark,
            source,
            f"{tmp_path}/target",
            digest=lambda text: length(text).cast("string"),
        )
    assert_rows_equal(ledger_df.filter("is_copy").select("doc_id"), [(3,), (5,)])
    assert_rows_equal(
        duplicate_groups(ledger_df).select("doc_id", "keep_id"),
        [(1, 3), (2, 4), (3, 3), (4, 4), (5, 3), (6, 6)],
    )


def test_edge_cases(spark):
    rows = edge_case_rows()
    assert_filtered_rows(
        drop_exact_duplicates(documents(spark, rows)), [rows[2], rows[5], *rows[8:]]
    )


def test_empty_table(spark):
    assert_filtered_rows(drop_exact_duplicates(documents(spark, [])), [])


def test_ledger_is_parquet_partitioned_by_batch(spark, tmp_path):
    for name, rows in {"first": {1: "a"}, "second": {2: " a"}}.items():
        update_ledger(
            spark, write_feed_file(tmp_path, name, rows), f"{tmp_path}/target"
        )
    assert sorted(path.name for path in (tmp_path / "target/ledger").iterdir()) == [
        "batch=0",
        "batch=1",
    ]
    ledger_df = spark.read.parquet(f"{tmp_path}/target/ledger")
    assert_rows_equal(
        ledger_df.select("batch", "doc_id", "is_copy"), [(0, 1, False), (1, 2, True)]
    )


def test_rejects_ledger_with_incompatible_layout(spark, tmp_path):
    (tmp_path / "target/ledger/parts").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="other than batches"):
        update_ledger(
            spark, write_feed_file(tmp_path, "first", {1: "a"}), f"{tmp_path}/target"
        )
