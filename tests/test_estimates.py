"""Tests that approximate queries match exact results within the error bounds documented in the README."""

from datetime import timedelta

import numpy as np
import pytest

from tests.compare import collect_rows, run_sql
from tillstar.estimates import queries
from tillstar.estimates.quantiles import AMOUNT_QUANTILES
from tillstar.statements import prepend_shared_ctes


@pytest.fixture(params=["medium_tables", "awkward", "no_sales"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def exact(folder: str, sql: str) -> list[tuple]:
    return collect_rows(run_sql(folder, prepend_shared_ctes(sql)))


def assert_close_counts(estimates: list[int], exact_counts: list[int]) -> None:
    exact_counts = np.array(exact_counts)
    errors = np.abs(np.array(estimates) - exact_counts)
    assert (errors <= np.maximum(0.1 * exact_counts, 3)).all()
    assert (errors <= np.maximum(0.04 * exact_counts, 1)).mean() >= 0.95
    assert (errors[exact_counts == 0] == 0).all()


def test_distinct_rollup(spark, folder):
    sql = """
        SELECT ['day', 'month', 'year', 'total'][bit_count(grouping(y, m, d)) + 1], coalesce(d, m, y)::DATE,
               count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, order_date AS d, date_trunc('month', d) AS m, date_trunc('year', d) AS y FROM identified_lines)
        WHERE is_valid AND d IS NOT NULL GROUP BY ROLLUP (y, m, d)
    """
    expected = sorted(exact(folder, sql))
    actual = sorted(collect_rows(queries.approx_distinct_rollup(spark, folder)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for column in (3, 4):
        assert_close_counts(
            [row[column] for row in actual], [row[column] for row in expected]
        )


def test_rolling_active_customers(spark, folder):
    customers_by_date = dict(
        exact(
            folder,
            "SELECT order_date, list(customer_id) FROM identified_lines WHERE is_valid GROUP BY 1",
        )
    )
    actual = collect_rows(queries.approx_rolling_active_customers(spark, folder))
    assert len({row[0] for row in actual}) == len(actual) == 1096
    for column, window_days in enumerate((30, 90, 365), 1):
        windows = (
            [
                customers_by_date.get(row[0] - timedelta(offset), [])
                for offset in range(window_days)
            ]
            for row in actual
        )
        exact_counts = [
            len(set().union(*daily_customers)) for daily_customers in windows
        ]
        assert_close_counts([row[column] for row in actual], exact_counts)


def test_amount_quantiles(spark, folder):
    sql = """
        SELECT if(grouping(category) = 1, 'total', 'category'), category, list(total_amount::DOUBLE)
        FROM sales LEFT JOIN products USING (product_id) WHERE total_amount IS NOT NULL
        GROUP BY ROLLUP (category) HAVING count(*) > 0
    """
    groups = {
        (level, category): np.array(amounts)
        for level, category, amounts in exact(folder, sql)
    }
    actual = queries.approx_amount_quantiles(spark, folder).collect()
    assert {(row.level, row.category): row.row_count for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    for row in actual:
        amounts = groups[row.level, row.category]
        for name, fraction in AMOUNT_QUANTILES.items():
            assert (amounts < row[name]).sum() <= (fraction + 0.002) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (fraction - 0.002) * len(amounts) - 1
        assert (
            row.upper_fence - row.q3
            == pytest.approx(1.5 * (row.q3 - row.q1))
            == row.q1 - row.lower_fence
        )


def test_rfm_scores(spark, folder):
    sql = """
        SELECT customer_id, DATE '2025-01-01' - max(order_date), count(*), sum(total_amount)::DOUBLE
        FROM sales WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1
    """
    actual = sorted(collect_rows(queries.approx_rfm_scores(spark, folder)))
    assert [row[:4] for row in actual] == sorted(exact(folder, sql))
    for column, direction in ((1, -1), (2, 1), (3, 1)):
        metric_values = np.array([direction * row[column] for row in actual])
        scores = sorted({(direction * row[column], row[column + 3]) for row in actual})
        assert len(scores) == len(set(metric_values)) and scores == sorted(
            scores, key=lambda pair: pair[1]
        )
        for value, score in scores:
            assert (metric_values < value).mean() <= score / 5 + 0.01 and (
                metric_values <= value
            ).mean() >= (score - 1) / 5 - 0.01
