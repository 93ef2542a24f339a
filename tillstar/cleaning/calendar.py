"""Generate the date dimension and add its report labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from tillstar.functions.dates import day_name, month_name, quarter_label

_SATURDAY = 5


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a date dimension with one row per day from ``start`` to ``end``, inclusive."""
    return _generate_date_rows(
        spark.range(1).select(lit(start).alias("first"), lit(end).alias("last"))
    )


def find_missing_days(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return labelled rows for the dates missing from the calendar between the earliest and latest sale."""
    date_bounds = sales.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    return (
        _generate_date_rows(date_bounds)
        .join(calendar, "date", "left_anti")
        .withColumns(report_labels())
    )


def clean_calendar(calendar: DataFrame) -> DataFrame:
    return calendar.withColumns(
        {"date_str": col("date").cast("string"), **report_labels()}
    )


def report_labels() -> dict[str, Column]:
    return {
        "month_name": month_name("date"),
        "quarter_label": quarter_label("quarter", "year"),
    }


def _generate_date_rows(date_bounds: DataFrame) -> DataFrame:
    epoch_days = date_bounds.select(
        explode(sequence(unix_date("first"), unix_date("last"))).alias("day")
    )
    return epoch_days.select(date_from_unix_date("day").alias("date")).withColumns(
        {
            "month": month("date"),
            "year": year("date"),
            "quarter": quarter("date"),
            "week": weekofyear("date"),
            "day_name": day_name("date"),
            "is_weekend": weekday("date") >= _SATURDAY,
        }
    )
