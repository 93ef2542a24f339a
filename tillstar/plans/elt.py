"""ELT job: load the CSV exports into raw tables as is, then transform them with views."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillstar.concurrency import run_concurrently
from tillstar.functions.numbers import double
from tillstar.marts.views import register_views
from tillstar.sources.csv import read_csv_star
from tillstar.sources.literals import create_literal_df
from tillstar.sources.loads import read_load, replace_load
from tillstar.star import TABLES, Star

log = logging.getLogger(__name__)


def run_elt(
    spark: SparkSession,
    source: str,
    target: str,
    missing_tokens: Sequence[str] = (),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the five ``raw_`` tables in ``target``, register the views, and return row counts for all twelve.

    No rows are rejected. Values that cannot be cast to their type load as null, as do the missing fields of a short
    record. The ``unreadable`` column keeps the raw text of such values and records, and of numbers that lost decimals.

    For views listed in ``summed``, ``total_amount`` is summed in the same pass into an extra ``amount`` column.
    """
    exports = read_csv_star(spark, source, strict=False, missing_tokens=missing_tokens)
    raw = {f"raw_{name}": exports.table(name) for name in TABLES}
    observations = {name: Observation() for name in raw}
    replace_load(
        spark,
        target,
        {
            name: raw[name].observe(observations[name], F.count("*").alias("rows"))
            for name in raw
        },
    )
    layer_by_name = {
        name: layer
        for layer, views in register_views(read_raw_tables(spark, target)).items()
        for name in views
    }

    def compute_totals(name: str) -> tuple:
        if name in observations and name not in summed:
            return observations[name].get["rows"], None
        amount = F.sum("total_amount") if name in summed else lit(None)
        return spark.table(name).agg(F.count("*"), double(amount)).first()

    totals = run_concurrently(spark, layer_by_name, compute_totals)
    log.info(
        "Rows per object: %s", {name: count for name, (count, _) in totals.items()}
    )
    rows = [(name, layer, *totals[name]) for name, layer in layer_by_name.items()]
    report = create_literal_df(
        spark, rows, "object_name string, layer string, row_count bigint, amount double"
    )
    return report if summed else report.drop("amount")


def read_raw_tables(spark: SparkSession, path: str) -> Star:
    """Read the raw tables written by :func:`run_elt`. Pass them to ``register_views`` in any later session."""
    raw_tables = read_load(spark, path, [f"raw_{name}" for name in TABLES])
    return Star(lambda name: raw_tables[f"raw_{name}"])
