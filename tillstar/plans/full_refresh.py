"""Entry point that runs all stages of the nightly full refresh."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillstar.functions.numbers import double, or_zero
from tillstar.periods import CURRENT_YEAR
from tillstar.plans.elt import run_elt
from tillstar.plans.etl import run_etl
from tillstar.plans.reports import (
    materialize_wide_sales,
    run_eda_report,
    run_kpi_report,
)
from tillstar.sources.literals import create_literal_df
from tillstar.star import SALES

log = logging.getLogger(__name__)

_CONTROL_TOTALS_VIEW = "mart_sales_enriched"
_STAGE_RESULTS_SCHEMA = "stage_no int, stage string, status string, control_rows bigint, control_amount double"


class StageFailed(RuntimeError):
    """Raised when a refresh stage fails. Later stages are not started."""

    def __init__(self, stage: str):
        super().__init__(
            f"Stage '{stage}' failed; fix the cause and start the refresh again"
        )
        self.stage = stage


def run_full_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    year: int = CURRENT_YEAR,
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Load the warehouse, land the raw tables, then write the EDA and KPI reports.

    Outputs go to the ``warehouse``, ``landing``, ``eda`` and ``kpi`` directories under ``target``. Returns one
    row of control totals per stage: the count and amount of the underlying sales, computed from the written data.

    The refresh is idempotent: every stage overwrites its outputs and never reads a partially written table,
    so a failure at any point can be recovered by rerunning it.
    """
    warehouse = f"{target}/warehouse"
    exit_stack = ExitStack()
    observation = Observation()

    def observe_control_totals(sales_df: DataFrame) -> DataFrame:
        return sales_df.observe(
            observation,
            *_control_totals("eda", lit(True)),
            *_control_totals("kpi", col("is_valid")),
        )

    @cache
    def get_wide_sales() -> DataFrame:
        """Materialize the denormalized sales once for both reports, observing control totals during the write."""
        return exit_stack.enter_context(
            materialize_wide_sales(spark, warehouse, observe_control_totals)
        )

    def get_observed_totals(stage: str) -> DataFrame:
        totals = [observation.get[f"{stage}_{metric}"] for metric in ("rows", "amount")]
        return create_literal_df(spark, [totals], "rows bigint, amount double")

    def run_etl_stage() -> DataFrame:
        load_stats_df = run_etl(spark, source, warehouse, missing_tokens).filter(
            col("table_name") == SALES
        )
        return load_stats_df.selectExpr(
            "rows_loaded AS rows", "amount_loaded AS amount"
        )

    def run_elt_stage() -> DataFrame:
        view_stats_df = run_elt(
            spark, source, f"{target}/landing", missing_tokens, [_CONTROL_TOTALS_VIEW]
        )
        return view_stats_df.filter(
            col("object_name") == _CONTROL_TOTALS_VIEW
        ).withColumnRenamed("row_count", "rows")

    def run_eda_stage() -> DataFrame:
        run_eda_report(spark, warehouse, f"{target}/eda", get_wide_sales())
        return get_observed_totals("eda")

    def run_kpi_stage() -> DataFrame:
        run_kpi_report(spark, warehouse, f"{target}/kpi", year, wide=get_wide_sales())
        return get_observed_totals("kpi")

    with exit_stack:
        return _run_stages(
            spark,
            {
                "etl": run_etl_stage,
                "elt": run_elt_stage,
                "eda": run_eda_stage,
                "kpi": run_kpi_stage,
            },
        )


def _run_stages(
    spark: SparkSession, stages: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    results = []
    for stage_no, (stage, run_stage) in enumerate(stages.items(), 1):
        start_time = time.monotonic()
        try:
            row_count, amount = (
                run_stage()
                .agg(or_zero(F.sum("rows")), double(or_zero(F.sum("amount"))))
                .first()
            )
        except Exception as exc:
            log.error("Stage %d, %s, failed: %s", stage_no, stage, exc)
            raise StageFailed(stage) from exc
        log.info(
            "Stage %d, %s, completed in %.1f s over %d sales",
            stage_no,
            stage,
            time.monotonic() - start_time,
            row_count,
        )
        results.append((stage_no, stage, "completed", row_count, amount))
    return create_literal_df(spark, results, _STAGE_RESULTS_SCHEMA)


def _control_totals(stage: str, condition: Column) -> list[Column]:
    amount = double(F.sum(when(condition, col("total_amount"))))
    return [count_if(condition).alias(f"{stage}_rows"), amount.alias(f"{stage}_amount")]
