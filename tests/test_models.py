"""Test model quality on held-out data, and model behaviour on small, edge-case and empty inputs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.compare import assert_rows_equal, run_sql
from tests.samples import frame, sale
from tillstar.cleaning.tables import clean_sales, read_clean_star, filter_valid_sales
from tillstar.exploration.profile import correlation_matrix
from tillstar.models import queries
from tillstar.models.clusters import value_clusters
from tillstar.models.discount_response import fit_discount_response
from tillstar.models.forecast import forecast_category_revenue
from tillstar.models.lapse import predict_lapse
from tillstar.models.order_loss import predict_order_loss
from tillstar.models.recommendations import recommend_products
from tillstar.sources.literals import create_literal_df
from tillstar.sources.scratch import materialize
from tillstar.star import ORDERS, PRODUCTS
from tillstar.statements import prepend_shared_ctes

MID_YEAR = pd.Timestamp("2024-07-01")


def valid_sales(data_dir: str) -> pd.DataFrame:
    sql = """
        SELECT order_id, customer_id, product_id, order_date::TIMESTAMP AS day, qty, unit_price::DOUBLE AS price,
               total_amount::DOUBLE AS amount, category, raw.channel, raw.discount_pct, headers.status
        FROM sales LEFT JOIN products USING (product_id) LEFT JOIN first_headers raw USING (order_id)
        LEFT JOIN (SELECT line_no, status FROM headers) headers USING (line_no)
        WHERE is_valid
    """
    return run_sql(data_dir, prepend_shared_ctes(sql)).to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def assert_valid_offers(offers: pd.DataFrame, history: pd.DataFrame) -> None:
    catalogue = set(history.product_id)
    purchased = history.groupby("customer_id").product_id.agg(set)
    offers_by_customer = {
        customer_id: rows
        for customer_id, rows in offers.sort_values("rank_no").groupby("customer_id")
    }
    assert set(offers_by_customer) == {
        customer_id
        for customer_id, products in purchased.items()
        if products != catalogue
    }
    for customer_id, rows in offers_by_customer.items():
        eligible = catalogue - purchased[customer_id]
        assert list(rows.rank_no) == list(range(1, min(5, len(eligible)) + 1))
        assert rows.product_id.is_unique and set(rows.product_id) <= eligible
        assert rows.score.is_monotonic_decreasing and np.isfinite(rows.score).all()


@pytest.fixture(scope="module")
def sales(medium_tables) -> pd.DataFrame:
    return valid_sales(medium_tables)


@pytest.fixture(scope="module")
def examples(spark, small_tables):
    return materialize(
        filter_valid_sales(read_clean_star(spark, small_tables)).joined(
            ORDERS, PRODUCTS
        )
    )


def test_clusters_are_compact_and_ordered_by_spend(spark, medium_tables, sales):
    result = (
        queries.customer_value_clusters(spark, medium_tables)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    history = sales[sales.day < "2025-01-01"].groupby("customer_id")
    assert list(result.recency_days) == list(
        (pd.Timestamp("2025-01-01") - history.day.max()).dt.days
    )
    assert list(result.frequency) == list(history.size()) and np.allclose(
        result.monetary, history.amount.sum()
    )
    mean_spend = result.groupby("cluster").monetary.mean()
    assert (
        list(mean_spend.index) == [1, 2, 3, 4, 5] and mean_spend.is_monotonic_increasing
    )

    log_features = np.log1p(result[["recency_days", "frequency", "monetary"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(result.cluster).mean().to_numpy(),
        axis=2,
    )
    assert (distances.argmin(axis=1) + 1 == result.cluster).mean() >= 0.98

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(result.cluster) < compute_inertia(
        pd.qcut(result.monetary, 5, labels=False)
    )


@pytest.mark.parametrize(
    ("distinct_points", "copies"),
    [(1, 0), (2, 0), (1, 300), (3, 300), (5, 300), (6, 300)],
)
def test_all_clusters_are_used_given_enough_distinct_points(
    spark, distinct_points, copies
):
    amounts = [10] * copies + [10 + offset for offset in range(distinct_points)]
    rows = [sale(f"O{i}", f"C{i}", amount=amount) for i, amount in enumerate(amounts)]
    result = (
        value_clusters(clean_sales(frame(spark, "fact_sales", rows)))
        .toPandas()
        .sort_values("monetary")
    )
    assert list(result.cluster.unique()) == list(range(1, min(distinct_points, 5) + 1))
    assert result.groupby("monetary").cluster.nunique().max() == 1


@pytest.mark.parametrize("tables", ["medium_tables", "awkward"])
def test_discount_response_matches_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    eligible_sales = valid_sales(data_dir).query(
        "price > 0 and 0 <= discount_pct <= 100"
    )
    expected = []
    for category, rows in eligible_sales.groupby("category"):
        fit = [None] * 4
        if len(rows) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(rows)), rows.discount_pct, np.log(rows.price)]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, rows.qty)
            fit = [
                *coefficients.tolist(),
                float(1 - rss / rows.qty.var(ddof=0) / len(rows)),
            ]
        expected.append((category, len(rows), *fit))
    assert_rows_equal(queries.discount_response_model(spark, data_dir), expected)


def test_discount_response_is_null_for_constant_or_collinear_columns(spark):
    cases = {
        "constant qty": lambda n: (n, 10 + n % 7, 2),
        "constant discount": lambda n: (5, 10 + n, n % 3 + 1),
        "constant price": lambda n: (n, 11, n % 3 + 1),
        "price follows discount": lambda n: (n % 2 * 10, 11 + n % 2 * 6, n % 3 + 1),
    }
    rows = [(name, *make_row(i)) for name, make_row in cases.items() for i in range(41)]
    df = create_literal_df(
        spark, rows, "category string, discount_pct int, unit_price int, qty int"
    )
    assert_rows_equal(
        fit_discount_response(df),
        [(name, 41, None, None, None, None) for name in cases],
    )


@pytest.mark.parametrize(
    ("column", "value"),
    [("unit_price", "499.99"), ("unit_price", "15.99"), ("qty", "7")],
)
def test_constant_column_is_detected_across_skewed_partitions(spark, column, value):
    varying_exprs = [
        "id % 5 + 1 AS qty",
        "id % 97 + 1.5 AS unit_price",
        "id % 41 AS discount_pct",
        "id AS total_amount",
    ]
    df = spark.range(40_000, numPartitions=13).where("pmod(hash(id), 40000) < id")
    df = df.selectExpr(
        "string(pmod(hash(id, 1), 15)) AS category", *varying_exprs
    ).withColumn(column, expr(value))
    assert (
        fit_discount_response(df)
        .where("coalesce(intercept, discount_coef, r_squared) IS NOT NULL")
        .isEmpty()
    )
    null_corr_df = correlation_matrix(df).where("correlation IS NULL")
    assert (
        null_corr_df.count()
        == null_corr_df.where(f"'{column}' IN (column_a, column_b)").count()
        == 7
    )


def test_lapse_model_meets_auc_and_brier_score_baselines(spark, medium_tables, sales):
    result = (
        queries.customer_lapse_model(spark, medium_tables)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    history = sales[sales.day < MID_YEAR].groupby("customer_id")
    assert list(result.frequency) == list(history.size())
    assert list(result.recency_days) == list((MID_YEAR - history.day.max()).dt.days)
    assert list(result.lapsed) == list(
        ~result.index.isin(sales[sales.day.between(MID_YEAR, "2024-12-31")].customer_id)
    )
    assert roc_auc(result.lapsed, result.p_lapse) >= roc_auc(
        result.lapsed, result.recency_days
    )
    assert ((result.p_lapse - result.lapsed) ** 2).mean() <= 0.6 * result.lapsed.var(
        ddof=0
    )


def test_order_loss_model_beats_channel_rate_baseline(spark, medium_tables, sales):
    closed = (
        sales[sales.status.isin(["Delivered", "Cancelled", "Returned"])]
        .set_index("order_id")
        .sort_index()
    )
    closed = closed.assign(
        lost=closed.status != "Delivered", channel=closed.channel.fillna("none")
    )
    train = closed[closed.day < "2024-01-01"]
    holdout = closed[closed.day.dt.year == 2024]
    result = (
        queries.order_loss_model(spark, medium_tables)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    assert result.lost.to_dict() == holdout.lost.to_dict()
    baseline = holdout.channel.map(train.groupby("channel").lost.mean()).fillna(
        train.lost.mean()
    )
    assert roc_auc(result.lost, result.p_lost) > roc_auc(holdout.lost, baseline) + 0.03
    assert result.p_lost.mean() == pytest.approx(result.lost.mean(), abs=0.02)


def test_forecast_beats_naive_last_month_baseline(spark, medium_tables, sales):
    result = queries.category_revenue_forecast(spark, medium_tables).toPandas()
    assert (
        len(result)
        == 3 * sales[sales.day.between("2022-01-01", "2024-09-30")].category.nunique()
    )
    monthly_revenue = sales.groupby(
        ["category", sales.day.dt.strftime("%Y-%m")]
    ).amount.sum()
    actual = [
        monthly_revenue.get((row.category, f"{row.month_start:%Y-%m}"), 0)
        for row in result.itertuples()
    ]
    assert np.allclose(result.actual_revenue, actual)
    baseline = [
        monthly_revenue.get((category, "2024-09"), 0) for category in result.category
    ]
    assert (result.forecast_revenue - actual).abs().sum() <= 0.5 * (
        result.actual_revenue - baseline
    ).abs().sum()


def test_forecast_handles_new_and_discontinued_categories(spark):
    active_months = {"steady": range(36), "new": range(32, 36), "gone": range(20)}
    rows = [
        (
            category,
            date(2022 + month // 12, month % 12 + 1, 5),
            200 if month % 12 >= 9 else 100,
        )
        for category, months in active_months.items()
        for month in months
    ]
    result = forecast_category_revenue(
        create_literal_df(
            spark, rows, "category string, order_date date, total_amount int"
        )
    )
    assert_rows_equal(
        result.select("category", "forecast_revenue"),
        [("steady", 200.0), ("new", 200.0), ("gone", 0.0)] * 3,
    )


def test_recommendations_beat_popularity_baseline(spark, medium_tables, sales):
    history = sales[sales.day < MID_YEAR]
    holdout = sales[sales.day >= MID_YEAR]
    offers = queries.cross_sell_recommendations(spark, medium_tables).toPandas()
    assert_valid_offers(offers, history)
    buyer_counts = history.groupby("product_id").customer_id.nunique()
    popular = buyer_counts.sort_values(ascending=False, kind="stable").index.tolist()
    purchased = history.groupby("customer_id").product_id.agg(set)
    baseline = purchased.map(
        lambda owned: [item for item in popular[: len(owned) + 5] if item not in owned][
            :5
        ]
    )

    def count_hits(recommendations: pd.DataFrame) -> int:
        return recommendations.merge(
            holdout, on=["customer_id", "product_id"]
        ).customer_id.nunique()

    assert count_hits(offers) > 1.5 * count_hits(baseline.explode().reset_index())


@pytest.mark.parametrize("block", [3, 12, 1000])
def test_recommendations_are_complete_for_any_block_size(spark, awkward, block):
    offers = recommend_products(
        filter_valid_sales(read_clean_star(spark, awkward)).sales,
        products_per_block=block,
    )
    assert_valid_offers(
        offers.toPandas(), valid_sales(awkward).query("day < @MID_YEAR")
    )


def test_rare_product_in_large_catalogue_is_recommended_from_co_purchases(spark):
    unrelated = [
        (f"C{i}-{buyer}", f"P{i}") for i in range(10_100) for buyer in range(3)
    ]
    co_purchases = [
        (f"angler{i}", item) for i in range(30) for item in ("rod", "reel", "line")
    ]
    rows = [
        (*pair, date(2024, 6, 1))
        for pair in (
            *unrelated,
            *co_purchases,
            ("angler0", "lure"),
            ("angler1", "lure"),
        )
    ]
    offers = recommend_products(
        create_literal_df(
            spark, rows, "customer_id string, product_id string, order_date date"
        )
    )
    top_ranked_df = offers.where(
        "product_id = 'lure' AND rank_no = 1 AND customer_id LIKE 'angler%'"
    ).select("customer_id")
    assert_rows_equal(top_ranked_df, [(f"angler{i}",) for i in range(2, 30)])


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (predict_lapse, "2024-07-01", "lapsed"),
        (forecast_category_revenue, "2024-10-01", "actual_revenue"),
        (recommend_products, "2024-07-01", "product_id"),
    ],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    examples, model, cutoff, outcome
):
    assert_rows_equal(
        model(examples).drop(outcome),
        model(examples.where(col("order_date") < cutoff)).drop(outcome),
    )


def test_holdout_labels_do_not_leak_into_order_loss_model(examples):
    all_returned = expr(
        "if(order_year = 2024 AND status = 'Delivered', 'Returned', status)"
    )
    relabeled_predictions = predict_order_loss(
        examples.withColumn("status", all_returned)
    )
    assert_rows_equal(
        relabeled_predictions.drop("lost"), predict_order_loss(examples).drop("lost")
    )


@pytest.mark.parametrize(
    ("query", "prediction", "limit"),
    [
        (queries.customer_lapse_model, "p_lapse", 1),
        (queries.order_loss_model, "p_lost", 1),
        (queries.category_revenue_forecast, "forecast_revenue", 1e12),
        (queries.customer_value_clusters, "cluster", 5),
        (queries.cross_sell_recommendations, "rank_no", 5),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward, no_sales, query, prediction, limit
):
    predictions = query(spark, awkward).toPandas()[prediction]
    assert len(predictions) and predictions.between(0, limit).all()
    assert query(spark, no_sales).select(prediction).isEmpty()
