"""The scheduled refresh of the BI model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.bi.model import build_model, check_relationships, rejected_rows
from tillstar.concurrency import run_concurrently
from tillstar.sources.csv import read_csv_star
from tillstar.sources.loads import replace_load
from tillstar.sources.parquet import replace_table
from tillstar.sources.scratch import scoped_scratch_dir, scratch_scope
from tillstar.star import CUSTOMERS, ORDERS, PRODUCTS, TABLES, Star


def run_bi_refresh(
    spark: SparkSession, source: str, target: str, missing_tokens: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the five model tables in ``target`` from the CSV exports, and check their relationships.

    Rejected dimension rows are written to ``target/rejected``. The relationship report is written to
    ``target/relationships`` and returned. The exports are parsed once, before anything is overwritten, so the
    dashboards keep the previous model if an export is malformed.
    """
    exports = read_csv_star(spark, source, missing_tokens=missing_tokens)
    with scoped_scratch_dir(spark, "import") as staging_dir:
        staged = run_concurrently(
            spark,
            TABLES,
            lambda name: replace_table(exports.table(name), f"{staging_dir}/{name}"),
        )
        model = build_model(Star.of(**staged))
        loaded = replace_load(
            spark, target, {name: model.table(name) for name in TABLES}
        )

        def write_rejected_rows(name: str) -> DataFrame:
            with scratch_scope(spark):
                return replace_table(
                    rejected_rows(staged[name], loaded[name]),
                    f"{target}/rejected/{name}",
                )

        rejected = run_concurrently(
            spark, (ORDERS, CUSTOMERS, PRODUCTS), write_rejected_rows
        )
    return replace_table(
        check_relationships(Star.of(**loaded), rejected), f"{target}/relationships"
    )
