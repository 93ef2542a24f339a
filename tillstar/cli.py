"""Command-line interface: ``python -m tillstar <job> ...``. Each job prints the first rows of its result."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillstar.bi.context import GRAINS
from tillstar.bi.measures import MEASURES, evaluate
from tillstar.bi.model import read_model
from tillstar.functions.parsing import MISSING_TOKENS
from tillstar.incremental.customers import build_tier_history
from tillstar.incremental.orders import upsert_orders
from tillstar.incremental.sales import load_sales_batches, sales_table
from tillstar.marts.views import register_views
from tillstar.periods import CURRENT_YEAR, REPORT_YEARS
from tillstar.plans.bi_refresh import run_bi_refresh
from tillstar.plans.elt import read_raw_tables, run_elt
from tillstar.plans.etl import run_etl
from tillstar.plans.full_refresh import run_full_refresh
from tillstar.plans.publish import NAMESPACE, run_catalog_publish, run_dashboard_publish
from tillstar.plans.reports import (
    KPI_REPORT,
    run_analysis_export,
    run_eda_report,
    run_kpi_report,
)
from tillstar.session import build_session
from tillstar.sources.csv import write_csv
from tillstar.sources.parquet import read_with_declared_schema, read_stored_table
from tillstar.sources.sales_files import ingest_sales_lines, read_file_lines
from tillstar.sources.scratch import CHECKPOINT_DIR_KEY
from tillstar.sources.warehouse import read_warehouse
from tillstar.star import CUSTOMERS, ORDERS, SALES, TABLES
from tillstar.streaming.feeds import read_feed
from tillstar.streaming.matching import finalize_order_matches, stream_order_matches
from tillstar.streaming.sales import keep_arrival_quality, keep_clean_sales
from tillstar.streaming.totals import keep_customer_lifetime, stream_monthly_revenue

QUERY_PACKAGES = (
    *("sources", "cleaning", "marts", "analysis", "exploration", "kpis"),
    *("bi", "incremental", "estimates", "models", "plans"),
)
COMMON_OPTIONS = ("master", "scratch", "rows", "save")

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, master, scratch_dir, num_rows, save_path = (
        options.pop(name) for name in ("job", *COMMON_OPTIONS)
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)

    result = job(
        spark
        or build_session(
            master, {CHECKPOINT_DIR_KEY: scratch_dir} if scratch_dir else {}
        ),
        **options,
    )
    if not save_path:
        result.show(num_rows, truncate=60)
    elif save_path.endswith(".csv"):
        write_csv(result, save_path, mode="error")
    else:
        result.write.parquet(save_path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Job, summary: str, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        for arg_name in positional_args:
            command.add_argument(arg_name)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--scratch",
            metavar="PATH",
            help="a folder for intermediate results that all can reach",
        )
        command.add_argument(
            "--rows", type=int, default=200, help="how many result rows to print"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="store the result at a new path, as CSV if it ends in .csv",
        )
        return command

    load_commands = [
        refresh := add_job(
            "refresh",
            run_full_refresh,
            "run etl, elt, eda and kpi in turn",
            "source",
            "target",
        ),
        add_job(
            "etl",
            run_etl,
            "clean the CSV exports into the warehouse",
            "source",
            "target",
        ),
        add_job(
            "elt",
            run_elt,
            "land the CSV exports and verify the views over them",
            "source",
            "target",
        ),
        add_job(
            "bi-refresh",
            run_bi_refresh,
            "rebuild the BI model from the CSV exports",
            "source",
            "target",
        ),
    ]
    for load in load_commands:
        load.add_argument(
            "--na-is-null",
            dest="missing_tokens",
            action="store_const",
            const=MISSING_TOKENS,
            default=(),
            help="read NA, NULL, NaN and the like as missing values",
        )

    analyses = add_job(
        "analyses",
        run_analysis_export,
        "write the sixteen analyses",
        "warehouse",
        "output",
    )
    add_job(
        "eda", run_eda_report, "write the exploratory tables", "warehouse", "output"
    )
    kpi = add_job("kpi", _kpi, "write the KPI report", "warehouse", "output")
    for report in (refresh, analyses, kpi):
        report.add_argument(
            "--year", type=int, default=CURRENT_YEAR, help="the year to report on"
        )
    kpi.add_argument(
        "--prior-year",
        type=int,
        help="the year to compare with; by default the one before",
    )

    catalog = add_job(
        "publish-views",
        run_catalog_publish,
        "store the views over the raw tables in the catalog",
        "landing",
    )
    catalog.add_argument("--namespace", default=NAMESPACE)
    dashboards = add_job(
        "publish-dashboards",
        run_dashboard_publish,
        "write the data of all dashboard pages",
        "model",
        "output",
    )
    dashboards.add_argument(
        "--bookmarks", nargs="+", type=int, default=REPORT_YEARS, metavar="YEAR"
    )
    dashboards.add_argument(
        "--slicers", type=json.loads, help='such as {"quarter": [4], "tier": ["Gold"]}'
    )

    measures = add_job("measures", _measures, "evaluate BI measures", "model")
    measures.add_argument(
        "--measures",
        nargs="+",
        choices=MEASURES,
        default=list(MEASURES),
        metavar="MEASURE",
    )
    measures.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    measures.add_argument(
        "--slicers", type=json.loads, help='such as {"year": [2024], "tier": ["Gold"]}'
    )
    measures.add_argument("--grain", choices=GRAINS)

    sql = add_job("sql", _sql, "query the stored tables and views", "statement")
    sql.add_argument("--warehouse", help="the target of etl")
    sql.add_argument("--landing", help="the target of elt")
    add_job(
        "query",
        _query,
        "run one query on a folder of Parquet exports",
        "name",
        "source",
    )

    ingest = add_job(
        "ingest", _ingest, "type and quarantine the outlets' files", "folder", "target"
    )
    ingest.add_argument("--strict", action="store_true", help="fail on any problem")
    merge = add_job(
        "merge-sales",
        _merge_sales,
        "merge a batch into the cleaned fact",
        "lines",
        "target",
    )
    merge.add_argument("--batch", type=int, required=True)
    for merge in (
        add_job(
            "merge-orders",
            _merge_orders,
            "merge changes into the order table",
            "export",
            "changes",
            "target",
        ),
        add_job(
            "merge-customers",
            _merge_customers,
            "merge changes into the tier history",
            "export",
            "changes",
            "target",
        ),
    ):
        merge.add_argument(
            "--batch",
            required=True,
            help="a name that stands for these changes and no others",
        )

    for stream in (
        add_job(
            "stream-sales",
            _make_sales_stream_job(keep_clean_sales),
            "clean arriving sales",
            "sales",
            "target",
        ),
        add_job(
            "stream-quality",
            _make_sales_stream_job(keep_arrival_quality),
            "watch the feed's quality",
            "sales",
            "target",
        ),
        add_job(
            "stream-customers",
            _make_sales_stream_job(keep_customer_lifetime),
            "total up each customer",
            "sales",
            "target",
        ),
        add_job(
            "stream-revenue",
            _stream_revenue,
            "total up each month and channel",
            "sales",
            "orders",
            "target",
        ),
        matching := add_job(
            "stream-matches",
            _stream_matches,
            "pair sales with headers",
            "sales",
            "orders",
            "target",
        ),
    ):
        stream.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for example every '1 minute'",
        )
    matching.add_argument(
        "--ended", action="store_true", help="no more files will come"
    )
    return parser


def discover_queries() -> dict[str, Job]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tillstar.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run the named query on a directory of Parquet exports."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"Unknown query {name}; choose from {', '.join(queries)}")
    return queries[name](spark, source)


def _sql(
    spark: SparkSession, statement: str, warehouse: str | None, landing: str | None
) -> DataFrame:
    """Run Spark SQL over the five warehouse tables, the raw_, stg_ and mart_ views, or both."""
    if warehouse:
        star = read_warehouse(spark, warehouse)
        for name in TABLES:
            star.table(name).createOrReplaceTempView(name)
    if landing:
        register_views(read_raw_tables(spark, landing))
    return spark.sql(statement)


def _kpi(
    spark: SparkSession, warehouse: str, output: str, year: int, prior_year: int | None
) -> DataFrame:
    """Write the KPI report and return all its rows for display."""
    run_kpi_report(spark, warehouse, output, year, prior_year)
    report = read_stored_table(spark, f"{output}/{KPI_REPORT}").orderBy(
        "position", "value", ascending=[True, False]
    )
    return report.select(
        "section", "metric", "label", "display", "yoy_pct", "bar"
    ).fillna("")


def _measures(spark: SparkSession, model: str, **request) -> DataFrame:
    """Evaluate measures against the model written by bi-refresh."""
    report = evaluate(read_model(spark, model), **request)
    return report.orderBy(*report.columns)


def _ingest(spark: SparkSession, folder: str, target: str, strict: bool) -> DataFrame:
    """Recursively ingest the sales files in a directory and count their lines by error type."""
    return (
        ingest_sales_lines(read_file_lines(spark, folder), target, strict)
        .groupBy("problem")
        .count()
    )


def _merge_sales(spark: SparkSession, lines: str, target: str, batch: int) -> DataFrame:
    """Merge a numbered Parquet batch of raw sales lines into the cleaned fact table."""
    return load_sales_batches(
        sales_table(spark, target),
        {batch: read_with_declared_schema(spark, lines, SALES)},
    )


def _merge_orders(
    spark: SparkSession, export: str, changes: str, target: str, batch: str
) -> DataFrame:
    """Upsert a batch of order changes. The export is only used to initialize a new table."""
    batches = {batch: read_with_declared_schema(spark, changes, "order_updates")}
    return upsert_orders(
        read_with_declared_schema(spark, export, ORDERS), batches, target
    )


def _merge_customers(
    spark: SparkSession, export: str, changes: str, target: str, batch: str
) -> DataFrame:
    """Merge a batch of customer changes. The export is only used to initialize a new table."""
    batches = {batch: read_with_declared_schema(spark, changes, "customer_updates")}
    return build_tier_history(
        read_with_declared_schema(spark, export, CUSTOMERS), batches, target
    )


def _make_sales_stream_job(run_stream: Job) -> Job:
    def job(
        spark: SparkSession, sales: str, target: str, every: str | None
    ) -> DataFrame:
        return run_stream(read_feed(spark, sales, SALES), target, every)

    job.__doc__ = run_stream.__doc__
    return job


def _stream_revenue(
    spark: SparkSession, sales: str, orders: str, target: str, every: str | None
) -> DataFrame:
    """Maintain monthly net revenue per channel from the sales stream and a static order dimension."""
    return stream_monthly_revenue(
        read_feed(spark, sales, SALES),
        read_with_declared_schema(spark, orders, ORDERS),
        target,
        every,
    )


def _stream_matches(
    spark: SparkSession,
    sales: str,
    orders: str,
    target: str,
    every: str | None,
    ended: bool,
) -> DataFrame:
    """Join streaming sales to the order headers that arrive within one day of them."""
    matches = stream_order_matches(
        read_feed(spark, sales, SALES), read_feed(spark, orders, ORDERS), target, every
    )
    return (
        finalize_order_matches(read_with_declared_schema(spark, sales, SALES), target)
        if ended
        else matches
    )
