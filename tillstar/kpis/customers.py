"""Customer KPIs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillstar.functions.numbers import decimals_as_doubles, mean, percent
from tillstar.kpis.revenue import count_distinct_orders
from tillstar.operators.joins import outer_join_aggregates
from tillstar.operators.quantiles import value_distribution, quantiles
from tillstar.operators.ranks import ntile_scores
from tillstar.periods import CURRENT_YEAR
from tillstar.sources.scratch import materialize


def new_vs_returning(valid_sales: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Count the year's new and returning customers. A returning customer has a valid sale in an earlier year."""
    by_customer = valid_sales.filter(col("order_year") <= year).groupBy("customer_id")
    year_ranges_df = by_customer.agg(
        F.min("order_year").alias("first_year"), F.max("order_year").alias("last_year")
    )
    counts_df = year_ranges_df.filter(col("last_year") == year).agg(
        count("*").alias("active_customers"),
        count_if(col("first_year") == year).alias("new_customers"),
        count_if(col("first_year") < year).alias("returning_customers"),
    )
    return counts_df.withColumns(
        {
            f"{segment}_pct": percent(f"{segment}_customers", "active_customers")
            for segment in ("new", "returning")
        }
    )


def customer_lifetime(valid_sales: DataFrame) -> DataFrame:
    """Compute lifetime value (mean, exact median and 90th percentile) and repeat purchase metrics over all years."""
    customers_df = valid_sales.groupBy("customer_id")
    customers_df = customers_df.agg(
        F.sum("total_amount").alias("ltv"),
        count_distinct_orders(valid_sales).alias("orders"),
    )
    customers_df = materialize(customers_df.drop("customer_id"))
    averages_df = customers_df.agg(
        count("*").alias("customers"),
        mean("ltv").alias("avg_ltv"),
        percent(count_if(col("orders") > 1), count("*")).alias("repeat_pct"),
        mean("orders").alias("orders_per_customer"),
    )
    quantiles_df = quantiles(
        value_distribution(customers_df, "ltv"), {"median_ltv": 0.5, "p90_ltv": 0.9}
    )
    report_df = decimals_as_doubles(outer_join_aggregates([averages_df, quantiles_df]))
    return report_df.select(
        "customers",
        "avg_ltv",
        "median_ltv",
        "p90_ltv",
        "repeat_pct",
        "orders_per_customer",
    )


def value_deciles(valid_sales: DataFrame) -> DataFrame:
    """Group customers into deciles by descending lifetime value and return each decile's revenue and share."""
    customers_df = materialize(
        valid_sales.groupBy("customer_id").agg(F.sum("total_amount").alias("ltv"))
    )
    deciles_df = customers_df.withColumns(
        ntile_scores(customers_df, {"decile": -col("ltv")}, "customer_id", tiles=10)
    )
    deciles_df = deciles_df.groupBy("decile").agg(
        count("*").alias("customers"),
        F.min("ltv").alias("lowest_ltv"),
        F.sum("ltv").alias("revenue"),
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    share_columns = {
        "revenue_pct": percent("revenue", total_revenue),
        "cumulative_pct": percent(
            F.sum("revenue").over(Window.orderBy("decile")), total_revenue
        ),
    }
    return decimals_as_doubles(deciles_df.withColumns(share_columns))
