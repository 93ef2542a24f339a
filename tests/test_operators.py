import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, ntile, spark_partition_id

from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tillstar.operators.dedup import first_per_key
from tillstar.operators.grids import fill_grid
from tillstar.operators.histogram import histogram
from tillstar.operators.joins import JoinSide, join_group_metrics, salted_join
from tillstar.operators.quantiles import value_distribution, quantiles
from tillstar.operators.ranks import ntile_scores
from tillstar.operators.sequences import as_of_join, with_lag_lead
from tillstar.operators.skew import hot_keys
from tillstar.sources import scratch
from tillstar.sources.files import exists
from tillstar.sources.literals import create_literal_df


def make_keyed_df(spark, keys: list, row_id_col: str):
    return create_literal_df(
        spark, [(key, i) for i, key in enumerate(keys)], f"key string, {row_id_col} int"
    )


def side(df) -> JoinSide:
    return JoinSide(df, hot_keys(df, "key"), df.columns[1])


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    deduped_df = first_per_key(
        make_keyed_df(spark, ["a", None, "a", None, "b"], "line_no"), ["key"]
    )
    pre_shuffle_plan = get_query_plan(deduped_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert_rows_equal(deduped_df, [("a", 0), (None, 1), ("b", 4)])


def test_hot_keys_returns_keys_exceeding_partition_size(spark, as_if_large):
    keys = ["hot"] * 300 + [None] * 200 + ["warm"] * 50 + [str(i) for i in range(450)]
    assert hot_keys(make_keyed_df(spark, keys, "n"), "key") == ["hot", None]
    assert hot_keys(make_keyed_df(spark, [], "n"), "key") == []


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left = make_keyed_df(
        spark,
        ["both"] * 30
        + ["left"] * 30
        + [None] * 30
        + ["orphan"] * 30
        + ["right", "cold", "x"],
        "a",
    )
    right = make_keyed_df(
        spark,
        ["both"] * 30 + ["right"] * 30 + [None] * 30 + ["left", "left", "cold", "y"],
        "b",
    )
    joined = salted_join(side(left), side(right), "key", how)
    assert "_left_salt" in get_query_plan(joined) and "_right_salt" in get_query_plan(
        joined
    )
    assert_rows_equal(joined, left.join(right, "key", how))


@pytest.mark.parametrize("crowded", ["left", "right"])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, crowded):
    uniform_keys = [str(i) for i in range(2000)]
    keys = {
        "left": uniform_keys,
        "right": uniform_keys,
        crowded: uniform_keys + ["0"] * 2000,
    }
    joined = salted_join(
        side(make_keyed_df(spark, keys["left"], "a")),
        side(make_keyed_df(spark, keys["right"], "b")),
        "key",
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


@pytest.mark.parametrize("size", [0, 1, 3, 5, 7, 203])
def test_ntile_scores_match_builtin_ntile(spark, as_if_large, size):
    rng = random.Random(size)
    rows = [
        (f"c{rng.random()}", rng.choice([None, 1, 1, 1, 1, 2, 9]), rng.randint(-50, 50))
        for _ in range(size)
    ]
    df = create_literal_df(spark, rows, "id string, tied int, spread bigint")
    measures = {"first": col("tied"), "second": -col("spread")}
    expected = {
        name: ntile(5).over(Window.orderBy(measure, "id"))
        for name, measure in measures.items()
    }
    assert_rows_equal(
        df.withColumns(ntile_scores(df, measures, "id")), df.withColumns(expected)
    )


def test_quantiles_match_numpy(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        "many": [rng.choice([500, rng.randint(-900, 90000)]) for _ in range(999)],
        "one": [7],
        None: [1, 2],
    }
    rows = [
        (name, Decimal(cents) / 100)
        for name, values in groups.items()
        for cents in values
    ] + [("none", None)]
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "high": 0.999, "most": 1}
    result = quantiles(
        value_distribution(
            create_literal_df(spark, rows, "g string, x decimal(18,2)"), "x", ["g"]
        ),
        probabilities,
    )
    expected_cents = {
        name: np.quantile(values, list(probabilities.values()))
        for name, values in groups.items()
    }
    expected = [
        (name, *(cents / 100).tolist()) for name, cents in expected_cents.items()
    ]
    assert_rows_equal(
        [
            (name, *map(float, quantile_values))
            for name, *quantile_values in collect_rows(result)
        ],
        expected,
    )


@pytest.mark.parametrize("kind", ["decimal(18,2)", "double"])
@pytest.mark.parametrize(
    "values", [[5, 5], [-30, 0, 0, 10, 29, 30], list(range(0, 121))]
)
def test_histogram_matches_numpy(spark, values, kind):
    counts_df = create_literal_df(
        spark, [(value, 2) for value in [*values, None]], "x int, weight bigint"
    )
    bin_counts, bin_edges = (array.tolist() for array in np.histogram(values, 6))
    expected = [
        (i + 1, bin_edges[i], bin_edges[i + 1], 2 * bin_counts[i]) for i in range(6)
    ]
    assert_rows_equal(histogram(counts_df, col("x").cast(kind), 6), expected)


def test_fill_grid_adds_only_missing_rows(spark):
    sparse_df = create_literal_df(
        spark,
        [("a", 1, 10), ("a", 3, None), (None, 2, 5)],
        "line string, tick int, figure int",
    )
    expected = [
        ("a", 1, 10),
        ("a", 2, None),
        ("a", 3, None),
        (None, 1, None),
        (None, 2, 5),
        (None, 3, None),
    ]
    assert_rows_equal(fill_grid(sparse_df, ["line"], "tick", lit([1, 2, 3])), expected)


def test_lag_lead_crosses_time_bucket_boundaries(spark):
    rng = random.Random(5)
    rows = [
        (key, time, rng.choice([None, 1, 2]))
        for key in "ab"
        for time in [None, *rng.sample(range(100), 30)]
    ]
    df = create_literal_df(spark, rows, "key string, time int, x int")
    bucketed_df = with_lag_lead(
        df, ["key"], "time", "x", stretch=floor(col("time") / 7)
    )
    assert_rows_equal(bucketed_df, with_lag_lead(df, ["key"], "time", "x"))


def test_as_of_join_uses_latest_state_even_if_null(spark):
    events = create_literal_df(
        spark, [("a", 1), ("a", 5), ("a", 9), ("b", 1)], "key string, day int"
    )
    states = [("a", None, "old"), ("a", 5, "new"), ("a", 7, None), ("b", 2, "later")]
    joined = as_of_join(
        events,
        create_literal_df(spark, states, "key string, day int, tier string"),
        "key",
        "day",
    )
    assert_rows_equal(
        joined, [("a", 1, "old"), ("a", 5, "new"), ("a", 9, None), ("b", 1, None)]
    )


def test_join_group_metrics_handles_null_keys_and_global_aggregates(spark):
    df = make_keyed_df(spark, ["a", None], "n")
    assert_rows_equal(
        join_group_metrics(df, make_keyed_df(spark, [None], "figure"), ["key"]),
        [("a", 0, None), (None, 1, 0)],
    )
    assert_rows_equal(
        join_group_metrics(df, df.agg(F.max("n").alias("top")), []),
        [("a", 0, 1), (None, 1, 1)],
    )


def test_settle_writes_to_disk_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SETTLED_ROWS", 5)
    assert not scratch.settle(spark.range(5)).inputFiles()
    over_limit_df = scratch.settle(spark.range(6))
    assert over_limit_df.inputFiles() and over_limit_df.count() == 6


def test_materialized_uses_configured_dir_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, *args: str(tmp_path))
    (tmp_path / "other").touch()
    with scratch.materialized(spark.range(3)) as df:
        assert df.count() == 3 and all(
            str(tmp_path) in file_path for file_path in df.inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scratch_scope_deletes_only_dirs_created_in_scope(spark):
    before = scratch.create_scratch_dir(spark, "test")
    with scratch.scratch_scope(spark):
        inside = scratch.create_scratch_dir(spark, "test")
    after = scratch.create_scratch_dir(spark, "test")
    assert [exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_create_scratch_dir_raises_on_cluster_without_shared_storage(
    spark, monkeypatch
):
    conf = {"spark.sql.warehouse.dir": "file:/on/one/machine"}
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, *args: conf.get(key))
    monkeypatch.setattr(scratch, "_single_machine_root", "/on/one/machine")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(spark, "test")


def test_create_scratch_dir_falls_back_to_warehouse_dir_in_local_mode(
    spark, tmp_path, monkeypatch
):
    conf = {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, *args: conf.get(key))
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "_single_machine_root", None)
    assert scratch.create_scratch_dir(spark, "test").startswith(f"file:{tmp_path}/")
