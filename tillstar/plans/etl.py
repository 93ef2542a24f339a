"""ETL job: clean the CSV exports, then load them into the warehouse."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillstar.cleaning.quality import (
    band_distribution,
    null_checks,
    quality_summary,
    raw_sales_checks,
)
from tillstar.cleaning.tables import clean_star
from tillstar.concurrency import run_concurrently
from tillstar.functions.numbers import double, or_zero
from tillstar.sources.csv import OPTIONAL_COLUMNS, read_csv
from tillstar.sources.literals import create_literal_df
from tillstar.sources.parquet import COMPRESSION, read_raw_star, replace_table
from tillstar.sources.schemas import SCHEMAS
from tillstar.sources.scratch import scoped_scratch_dir
from tillstar.sources.warehouse import write_warehouse
from tillstar.star import DIMENSIONS, SALES, TABLES, Transform

log = logging.getLogger(__name__)

QUALITY_REPORTS = {"summary": quality_summary, "revenue_bands": band_distribution}
_CONTROL_TOTALS_SCHEMA = (
    "table_name string, rows_read bigint, null_id_dropped bigint, duplicates_dropped bigint, "
    "rows_loaded bigint, amount_loaded double"
)


def run_etl(
    spark: SparkSession, source: str, target: str, missing_tokens: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the five tables in ``target`` and the reports in ``target/quality``, and return control totals.

    Every export is parsed once, before anything is overwritten, so a missing file, a missing column
    or a malformed value fails the job while the existing warehouse is still intact.
    """
    observations = {name: Observation() for name in DIMENSIONS}
    row_counters = {name: _observe_row_count(observations[name]) for name in DIMENSIONS}
    with scoped_scratch_dir(spark, "import") as staging_dir:
        read_metrics = run_concurrently(
            spark,
            TABLES,
            lambda name: _ingest_export(
                spark, name, source, staging_dir, missing_tokens
            ),
        )
        warehouse = write_warehouse(
            clean_star(read_raw_star(spark, staging_dir)).derive(**row_counters), target
        )
    load_metrics = run_concurrently(
        spark,
        TABLES,
        lambda name: _collect_load_metrics(
            name, warehouse.table(name), observations.get(name)
        ),
    )
    run_concurrently(
        spark,
        QUALITY_REPORTS,
        lambda name: _report_quality(name, warehouse.sales, target),
    )

    control_totals = []
    for name in TABLES:
        rows_read = read_metrics[name]["rows_read"]
        null_ids = read_metrics[name].get("dropped_null_id", 0)
        rows_loaded = load_metrics[name]["rows"]
        duplicates = rows_read - null_ids - rows_loaded
        log.info(
            "%s: %d loaded, %d without ids and %d duplicates removed",
            name,
            rows_loaded,
            null_ids,
            duplicates,
        )
        control_totals.append(
            (
                name,
                rows_read,
                null_ids,
                duplicates,
                rows_loaded,
                load_metrics[name].get("amount"),
            )
        )
    return create_literal_df(spark, control_totals, _CONTROL_TOTALS_SCHEMA)


def _ingest_export(
    spark: SparkSession,
    name: str,
    source: str,
    staging_dir: str,
    missing_tokens: Sequence[str],
) -> dict[str, int]:
    """Stage one export as Parquet and return its data quality counts. ``received_at`` is checked but not loaded."""
    export = read_csv(
        spark, f"{source}/{name}.csv", SCHEMAS[name], missing_tokens=missing_tokens
    )
    checks = null_checks(export.columns) | (raw_sales_checks() if name == SALES else {})
    observation = Observation()
    observed_df = export.observe(
        observation, *[check.alias(label) for label, check in checks.items()]
    )
    observed_df.drop("received_at").write.parquet(
        f"{staging_dir}/{name}.parquet", compression=COMPRESSION
    )
    counts = observation.get
    log.info(
        "%s: %d rows and %d columns read",
        name,
        counts["rows_read"],
        len(export.columns),
    )
    null_counts = {
        column: counts[f"null_{column}"]
        for column in export.columns
        if column not in OPTIONAL_COLUMNS
    }
    if nonzero_null_counts := {
        column: count for column, count in null_counts.items() if count
    }:
        log.warning("%s: nulls per column: %s", name, nonzero_null_counts)
    return counts


def _observe_row_count(observation: Observation) -> Transform:
    return lambda df: df.observe(observation, F.count("*").alias("rows"))


def _collect_load_metrics(
    name: str, df: DataFrame, observation: Observation | None
) -> dict:
    """Return a table's load metrics.

    Dimensions are counted on write. The fact table is read back, as range partition sampling would double-count it.
    """
    if name != SALES:
        return observation.get
    amount = col("total_amount")
    row_count, total, non_positive = df.agg(
        F.count("*"), double(or_zero(F.sum(amount))), count_if(amount <= 0)
    ).first()
    if non_positive:
        log.warning(
            "%s: %d sales have a non-positive amount and are flagged invalid",
            name,
            non_positive,
        )
    return {"rows": row_count, "amount": total}


def _report_quality(name: str, sales: DataFrame, target: str) -> None:
    report = replace_table(QUALITY_REPORTS[name](sales), f"{target}/quality/{name}")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Quality report, %s: %s", name, [row.asDict() for row in report.collect()]
        )
