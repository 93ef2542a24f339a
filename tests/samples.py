"""Builders for small test tables. All rows are synthetic, and many are deliberately corrupt."""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.sources.schemas import SCHEMAS

NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)


def sale(
    order_id,
    customer_id="C1",
    product_id="P1",
    day="2024-06-01",
    amount=100,
    qty=1,
    price=100,
    **more,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "product_id": product_id,
        "order_date": day and date.fromisoformat(day),
        "qty": qty,
        "unit_price": _to_money(price),
        "total_amount": _to_money(amount),
        **more,
    }


def header(order_id, status="Delivered", discount_pct=0, channel="Web", **more) -> dict:
    return {
        "order_id": order_id,
        "status": status,
        "discount_pct": discount_pct,
        "channel": channel,
        **more,
    }


def customer(customer_id, city="Pune", tier="Gold", age_group="25-34", **more) -> dict:
    return {
        "customer_id": customer_id,
        "city": city,
        "tier": tier,
        "age_group": age_group,
        **more,
    }


def product(product_id, category, sub_category="Other") -> dict:
    return {
        "product_id": product_id,
        "category": category,
        "sub_category": sub_category,
    }


def calendar(
    start_date: date = date(2022, 1, 1), end_date: date = date(2024, 12, 31)
) -> list[dict]:
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return [
        {
            "date": day,
            "month": day.month,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "week": day.isocalendar().week,
            "day_name": day.strftime("%A"),
            "is_weekend": day.weekday() >= 5,
        }
        for day in days
    ]


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. ``line_no`` defaults to row order and ``received_at`` to ``NOON``."""
    rows_with_defaults = [
        {"line_no": line_no, "received_at": NOON, **row}
        for line_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(SCHEMAS[table_name])
    )


def frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write one Parquet file per table and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate a star schema with many nulls, ties, duplicates, orphan keys and inconsistently formatted labels.

    Keys are skewed: one order id covers about a third of the fact table, another a third of the order headers, and
    one customer a third of the sales and of the customer updates. Rows are not sorted by ``line_no``.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(prefix: str, count: int, hot_key: str | None = None) -> list:
        regular_ids = [f"{prefix}{i}" for i in range(count)]
        edge_case_ids = [
            None,
            None,
            "",
            f"{prefix.lower()}1",
            f" {prefix}1",
            f"{prefix}é",
            f"{prefix}😀",
            f"{prefix}ｚ",
        ]
        return (
            regular_ids + edge_case_ids + ([hot_key] * (count // 2) if hot_key else [])
        )

    def make_variants(*labels: str) -> list:
        dirty_labels = [
            variant
            for label in labels
            for variant in (f" {label} ", f"\t{label}", f"{label}\xa0", label.upper())
        ]
        return [*labels * 8, *dirty_labels, None, None, "", " "]

    def random_timestamp() -> datetime:
        midnight = datetime(
            choice([2022, 2024, 2024]),
            choice([3, 10, 11, 12]),
            choice([1, 1, 2, 3]),
            tzinfo=UTC,
        )
        return midnight + choice(
            [
                timedelta(0),
                timedelta(0),
                timedelta(hours=9),
                timedelta(microseconds=choice([-1, 1])),
            ]
        )

    def add_sequence_numbers(rows: list[dict], column: str = "line_no") -> list[dict]:
        return [
            {**row, column: number}
            for row, number in zip(rows, rng.sample(range(3 * len(rows)), len(rows)))
        ]

    def add_duplicates(updates: list[dict]) -> list[dict]:
        updates = add_sequence_numbers(updates, "update_id")
        return updates + rng.sample(updates, len(updates) // 5)

    months = [
        f"{year}-{month:02}"
        for year in (2022, 2023, 2024)
        for month in (1, 3, 4, 9, 10, 12)
    ]
    days = [f"{month}-{day:02}" for month in months for day in (1, 30)]
    days += [
        None,
        None,
        "1970-01-01",
        "2021-12-31",
        "2024-02-29",
        "2024-11-02",
        "2025-01-01",
        "2025-03-04",
    ]
    amounts = [
        None,
        0,
        -0.5,
        -1,
        -250.5,
        0.01,
        10.5,
        99.5,
        100,
        100,
        100,
        250.25,
        310.75,
        480,
        640.1,
        999.99,
    ]
    amounts += [1000, 1000.01, 1500.5, 5000, 20000, 50000, 50000.01, 1234567.89]
    cities = make_variants("Pune", "d'él-on-YEV 9b", "झोरविलक", "Зорвильск") + [
        'flat 1, "x"\r\n\\y' * 40
    ]
    tiers = make_variants("Bronze", "Silver", "Gold", "Platinum") + ["gold plus"]
    categories = make_variants("Electronics", "Clothing", "Pantry")
    sub_categories = make_variants("Spares", "Scarves, Wraps", '12" Rulers', "Hats")

    def random_header(order_id, **more) -> dict:
        status = choice(make_variants("Delivered", "Cancelled", "Returned", "Placed"))
        discount = choice([None, -5, 0, 0, 1, 10, 10, 11, 20, 21, 30, 100, 150])
        return header(
            order_id, status, discount, choice(make_variants("Web", "Shop")), **more
        )

    def random_customer(customer_id, **more) -> dict:
        return customer(
            customer_id,
            choice(cities),
            choice(tiers),
            choice(make_variants("18-24", "55+")),
            **more,
        )

    sales = [
        sale(
            choice(make_ids("O", 700, hot_key="O7")),
            choice(make_ids("C", 60, hot_key="C3")),
            choice(make_ids("P", 34)),
            choice(days),
            amount=choice(amounts),
            qty=choice([None, -1, 0, *range(1, 4), *range(1, 12)]),
            price=choice(amounts),
            received_at=random_timestamp(),
        )
        for _ in range(1500)
    ]
    updated_order_ids = [
        order_id
        for order_id in make_ids("O", 720, hot_key="O9")
        if order_id is not None
    ]
    updated_customer_ids = [
        customer_id
        for customer_id in make_ids("C", 64, hot_key="C3")
        if customer_id is not None
    ]
    return {
        "fact_sales": add_sequence_numbers(sales),
        "dim_orders": add_sequence_numbers(
            [
                random_header(
                    choice(make_ids("O", 680, hot_key="O8")),
                    received_at=random_timestamp(),
                )
                for _ in range(1400)
            ]
        ),
        "dim_customers": add_sequence_numbers(
            [random_customer(choice(make_ids("C", 56))) for _ in range(130)]
        ),
        "dim_products": add_sequence_numbers(
            [
                product(
                    choice(make_ids("P", 32)),
                    choice(categories),
                    choice(sub_categories),
                )
                for _ in range(80)
            ]
        ),
        "dim_date": calendar(),
        "order_updates": add_duplicates(
            [
                random_header(
                    choice(updated_order_ids),
                    changed_at=random_timestamp(),
                    is_deleted=rng.random() < 0.3,
                )
                for _ in range(700)
            ]
        ),
        "customer_updates": add_duplicates(
            [
                customer(
                    choice(updated_customer_ids),
                    choice(["Pune", "PUNE ", None]),
                    choice(["Gold", "gold", "Silver", None]),
                )
                | {"changed_at": random_timestamp()}
                for _ in range(300)
            ]
        ),
    }


def _to_money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
