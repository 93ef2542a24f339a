import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import array, col

from tests.compare import collect_rows
from tillstar.functions import dates, display, numbers, rules, text
from tillstar.sources.literals import create_literal_df


def evaluate_expression(spark, expression, schema: str, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in collect_rows(
            create_literal_df(spark, rows, schema).select(expression)
        )
    ]


def assert_expression_results(spark, expression, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


def test_strip_removes_all_leading_and_trailing_whitespace(spark):
    cases = {f"{space}a{space}b{space * 2}": f"a{space}b" for space in text.WHITE_SPACE}
    cases |= {None: None, " \t": "", "à": "à", "\N{ZWSP}a": "\N{ZWSP}a"}
    assert_expression_results(spark, text.strip("x"), "x string", cases)


def test_title_case_capitalizes_each_run_of_letters(spark):
    labels = [
        "d'él-on-YEV 9b",
        "navi-mumbai",
        "a  b\tc",
        " x",
        "ЗОРВИЛЬСК",
        "झोरविलक",
        "$1 \\a",
        "",
        "über_stadt",
    ]
    assert_expression_results(
        spark,
        text.title_case("x"),
        "x string",
        {label: label.title() for label in labels},
    )


def test_title_case_ignores_non_letters_and_uses_uppercase_mapping(spark):
    assert_expression_results(
        spark,
        text.title_case("x"),
        "x string",
        {"sector Ⅳ": "Sector Ⅳ", "ǆakovo": "Ǆakovo", None: None},
    )


@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_is_exact(spark, mode):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.choice([-8, -2, 2, 3, 4, 8, 40]))
        for _ in range(300)
    ]
    near_tie_pairs = [
        (Decimal(10**15) * Decimal("1.005") + Decimal(offset) / 100, 10**15)
        for offset in (-1, 0, 1)
    ]
    with localcontext(prec=60):
        cases = {
            (a, b): (a / b).quantize(Decimal("0.01"), mode)
            for a, b in pairs + near_tie_pairs
        }
    cases |= {(Decimal(1), 0): None, (None, 1): None, (Decimal(1), None): None}
    assert_expression_results(
        spark,
        numbers.rounded_ratio("a", "b", mode == ROUND_HALF_EVEN),
        "a decimal(28,2), b bigint",
        cases,
    )


def test_format_rupees_switches_units_and_rounds_half_even(spark):
    expected_labels = {
        "12344.5": "₹12,344",
        "12345.5": "₹12,346",
        "-250000": "₹-250,000",
        "99999.99": "₹100,000",
        "100000": "₹1.00 L",
        "150500": "₹1.50 L",
        "150500.01": "₹1.51 L",
        "151500": "₹1.52 L",
        "9999999": "₹100.00 L",
        "10000000": "₹1.00 Cr",
        "12345000000": "₹1234.50 Cr",
    }
    cases = {Decimal(amount): label for amount, label in expected_labels.items()}
    assert_expression_results(
        spark, display.format_rupees("x"), "x decimal(28,2)", {**cases, None: None}
    )


def test_share_bar_rounds_down_to_whole_blocks(spark):
    assert_expression_results(
        spark,
        display.share_bar("a", "b"),
        "a int, b int",
        {(6, 100): "███", (599, 10000): "██", (1, 0): None},
    )


def test_band_upper_bounds_are_inclusive(spark):
    revenue_cases = {
        None: None,
        0: None,
        1: "micro",
        1000: "micro",
        1001: "small",
        20000: "medium",
        50001: "mega",
    }
    assert_expression_results(spark, rules.revenue_band("x"), "x int", revenue_cases)
    valid_discount_cases = {
        0: "no_discount",
        10: "low",
        11: "medium",
        20: "medium",
        100: "high",
    }
    assert_expression_results(
        spark,
        rules.checked_discount_tier("x"),
        "x int",
        {**valid_discount_cases, None: None, -1: None, 101: None},
    )
    assert_expression_results(
        spark,
        rules.discount_tier("x"),
        "x int",
        {**valid_discount_cases, None: "high", -1: "low", 101: "high"},
    )


def test_date_boundary_is_midnight_utc(spark):
    microsecond = timedelta(microseconds=1)
    for day in (date(2024, 3, 10), date(1969, 12, 31)):
        midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
        timestamps = [midnight - microsecond, midnight, midnight + microsecond]
        assert evaluate_expression(
            spark, dates.to_utc_date("x"), "x timestamp", timestamps
        ) == [day - timedelta(1), day, day]
        assert evaluate_expression(
            spark, dates.ceil_to_utc_date("x"), "x timestamp", timestamps
        ) == [day, day, day + timedelta(1)]


def test_day_and_month_names_handle_date_skipped_by_session_time_zone(spark):
    kiritimati_session = spark.newSession()
    kiritimati_session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    names_expr = array(dates.day_name("x"), dates.month_name("x"))
    assert evaluate_expression(
        kiritimati_session, names_expr, "x date", [date(1994, 12, 31), None]
    ) == [["Saturday", "December"], [None, None]]


def test_month_index_round_trips_to_month_start(spark):
    days = [date(1970, 1, 31), date(2023, 12, 31), date(2024, 2, 29)]
    round_trip_expr = dates.month_start(dates.month_index(col("x")))
    assert evaluate_expression(spark, round_trip_expr, "x date", days) == [
        day.replace(day=1) for day in days
    ]
