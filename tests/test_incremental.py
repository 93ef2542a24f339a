import random
from datetime import date, timedelta

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, get_query_plan
from tests.samples import (
    NOON,
    edge_case_tables,
    customer,
    frame,
    header,
    sale,
    write_tables,
)
from tillstar.cleaning.tables import read_clean_star
from tillstar.incremental import queries
from tillstar.incremental.customers import build_tier_history
from tillstar.incremental.orders import upsert_orders
from tillstar.incremental.sales import load_sales_batches, sales_table
from tillstar.operators import joins
from tillstar.sources import keyed_table
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.literals import create_literal_df
from tillstar.sources.parquet import read_raw_star
from tillstar.sources.schemas import INT, TEXT, build_schema
from tillstar.statements import statement

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


def shuffled_batches(spark, feed_name: str) -> dict:
    """Split a change feed into randomly ordered batches, replaying the first batch at the end."""
    changes = edge_case_tables()[feed_name]
    random.Random(1).shuffle(changes)
    return {
        batch_id: frame(spark, feed_name, changes[start::3])
        for batch_id, start in enumerate([0, 1, 2, 0])
    }


def test_keyed_table_preserves_upsert_semantics_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    rng = random.Random(0)
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    expected = {}
    for batch_id, size in enumerate([5000, 3, 0, 3, 3, 4000, 3, 3]):
        changes = {
            key: batch_id
            for key in [None, *map(str, rng.sample(range(size + 5), size))]
        }
        table.upsert(
            batch_id, create_literal_df(spark, changes.items(), KEY_VALUE_SCHEMA)
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert table.unused_parts()
    reopened = KeyedTable.open(spark, str(tmp_path))
    reopened.upsert(0, create_literal_df(spark, [("again", 1)], KEY_VALUE_SCHEMA))
    assert_rows_equal(reopened.read(), expected.items())
    lookup_keys_df = create_literal_df(
        spark, [(None,), (None,), ("unknown",)], "key string"
    )
    assert_rows_equal(reopened.rows_matching(lookup_keys_df), [(None, 7)])


def test_writer_deletes_only_its_own_compacted_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 1)
    monkeypatch.setattr(keyed_table, "READABLE_VERSIONS", 1)
    KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA).upsert(
        0, create_literal_df(spark, [("0", 0)], KEY_VALUE_SCHEMA)
    )
    (previous_run_part,), table = (tmp_path / "parts").iterdir(), KeyedTable.open(
        spark, str(tmp_path)
    )
    for batch_id in (1, 2):
        table.upsert(
            batch_id,
            create_literal_df(spark, [(str(batch_id), batch_id)], KEY_VALUE_SCHEMA),
        )
    assert (
        table.unused_parts() == [str(previous_run_part)] and table.read().count() == 3
    )


def test_small_upsert_into_large_table_resolves_conflicts_by_preference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    table = KeyedTable(
        spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA, prefer={"value": "lowest"}
    )
    initial_rows = {str(i): 5 for i in range(5000)}
    table.upsert(1, create_literal_df(spark, initial_rows.items(), KEY_VALUE_SCHEMA))
    table.upsert(
        2,
        create_literal_df(
            spark,
            [("0", 4), ("0", 3), ("1", 6), ("2", None), (None, 9)],
            KEY_VALUE_SCHEMA,
        ),
    )
    current_df = KeyedTable.open(spark, str(tmp_path)).read()
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(current_df)
    assert_rows_equal(current_df, (initial_rows | {"0": 3, None: 9}).items())


def test_replaying_committed_batch_with_extra_rows_raises(spark, tmp_path):
    table = sales_table(spark, str(tmp_path))
    load_sales_batches(table, {1: frame(spark, "fact_sales", [sale("O1")])})
    with pytest.raises(ValueError, match="new number"):
        load_sales_batches(
            table, {1: frame(spark, "fact_sales", [sale("O1"), sale("O2")])}
        )


def test_incremental_fact_load_resumes_and_matches_full_load(
    spark, awkward, tmp_path, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(OSError):
        queries.incremental_fact_load(spark, awkward, str(tmp_path))
    for _ in range(2):
        report_df = queries.incremental_fact_load(spark, awkward, str(tmp_path))
        assert_matches_sql(
            report_df, awkward, statement("incremental", "incremental_fact_load")
        )
    assert_rows_equal(
        KeyedTable.open(spark, str(tmp_path)).read().drop("line_no"),
        read_clean_star(spark, awkward).sales,
    )


def test_order_upsert_is_independent_of_batching(
    spark, awkward, tmp_path, stop_at_commit
):
    args = (
        read_raw_star(spark, awkward).orders,
        shuffled_batches(spark, "order_updates"),
        str(tmp_path),
    )
    stop_at_commit(3)
    with pytest.raises(OSError):
        upsert_orders(*args)
    assert_matches_sql(
        upsert_orders(*args), awkward, statement("incremental", "order_status_upsert")
    )


def test_late_stale_update_does_not_restore_deleted_order(spark, tmp_path):
    deletion = header("O1", update_id=1, changed_at=NOON, is_deleted=True)
    stale_update = header(
        "O1", update_id=2, changed_at=NOON - timedelta(1), is_deleted=False
    )
    batches = {
        "first": frame(spark, "order_updates", [deletion]),
        "late": frame(spark, "order_updates", [stale_update]),
    }
    assert upsert_orders(
        frame(spark, "dim_orders", [header("O1")]), batches, str(tmp_path)
    ).isEmpty()


def test_tier_history_is_independent_of_batching(
    spark, awkward, tmp_path, stop_at_commit
):
    args = (
        read_raw_star(spark, awkward).customers,
        shuffled_batches(spark, "customer_updates"),
        str(tmp_path),
    )
    stop_at_commit(3)
    with pytest.raises(OSError):
        build_tier_history(*args)
    assert_matches_sql(
        build_tier_history(*args),
        awkward,
        statement("incremental", "customer_tier_history"),
    )


def test_late_arriving_change_turns_noop_update_into_new_version(spark, tmp_path):
    gold_update = customer("C1", tier="GOLD", update_id=1, changed_at=NOON)
    late_silver_update = customer(
        "C1", tier="Silver", update_id=2, changed_at=NOON - timedelta(1)
    )
    snapshot_df = frame(spark, "dim_customers", [customer("C1")])
    history_df = build_tier_history(
        snapshot_df, {1: frame(spark, "customer_updates", [gold_update])}, str(tmp_path)
    )
    assert history_df.count() == 1
    history_df = build_tier_history(
        snapshot_df,
        {2: frame(spark, "customer_updates", [late_silver_update])},
        str(tmp_path),
    )
    expected = [
        (1, "Gold", NOON - timedelta(1)),
        (2, "Silver", NOON),
        (3, "Gold", None),
    ]
    assert_rows_equal(history_df.select("version_no", "tier", "valid_to"), expected)


def test_restatement_is_idempotent(spark, awkward, tmp_path):
    queries.monthly_revenue_restatement(spark, awkward, str(tmp_path))
    paths_before = sorted(tmp_path.rglob("*"))
    rerun_df = queries.monthly_revenue_restatement(spark, awkward, str(tmp_path))
    assert_matches_sql(
        rerun_df, awkward, statement("incremental", "monthly_revenue_restatement")
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_restatement_reflects_inserted_and_deleted_fact_rows(spark, awkward, tmp_path):
    tables = edge_case_tables()
    early_sales = [
        row
        for row in tables["fact_sales"]
        if row["order_date"] and row["order_date"] < date(2024, 6, 15)
    ]
    deleted_sale = sale("withdrawn", day="1999-01-01", line_no=10**6)
    earlier_source = write_tables(
        tmp_path / "earlier", **tables | {"fact_sales": [*early_sales, deleted_sale]}
    )
    for source in (earlier_source, awkward):
        report_df = queries.monthly_revenue_restatement(
            spark, source, f"{tmp_path}/target"
        )
        assert_matches_sql(
            report_df, source, statement("incremental", "monthly_revenue_restatement")
        )


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("order_status_upsert", "order_updates"),
        ("customer_tier_history", "customer_updates"),
    ],
)
def test_applies_late_arriving_changes_within_already_merged_id_ranges(
    spark, awkward, tmp_path, name, feed
):
    tables = edge_case_tables()
    ids = [change["update_id"] for change in tables[feed]]
    early_changes = [
        change
        for change, update_id in zip(tables[feed], ids)
        if update_id % 4 or update_id in (min(ids), max(ids))
    ]
    for source in (
        write_tables(tmp_path / "early", **tables | {feed: early_changes}),
        awkward,
    ):
        result = getattr(queries, name)(spark, source, f"{tmp_path}/target", batches=1)
    assert_matches_sql(result, awkward, statement("incremental", name))


def test_small_batch_does_not_shuffle_existing_rows(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    table = KeyedTable(spark, str(tmp_path), ["key"], KEY_VALUE_SCHEMA)
    plans = []

    def update_counts(incoming_df, matched_df, previous_counts: dict) -> dict:
        plans.append(get_query_plan(matched_df))
        return {
            "rows": previous_counts.get("rows", 0)
            + incoming_df.count()
            - matched_df.count()
        }

    table.upsert(
        1,
        create_literal_df(spark, [(str(i), 1) for i in range(5000)], KEY_VALUE_SCHEMA),
        update_counts,
    )
    table.upsert(
        2,
        create_literal_df(spark, [("0", 2), ("new", 2)], KEY_VALUE_SCHEMA),
        update_counts,
    )
    assert table.counts(2) == {"rows": 5001}
    assert (
        "BroadcastHashJoin LeftSemi" in plans[1] and "hashpartitioning" not in plans[1]
    )
