"""Skew-resistant joins, and null-safe joins of aggregates."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillstar.operators.skew import (
    estimated_bytes,
    hot_keys,
    null_safe_isin,
    shuffle_partitions,
)

# Maximum size of a materialized table that is broadcast to the executors.
BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class JoinSide:
    """One input of :func:`salted_join`, with its hot keys and a column that identifies the rows within a hot key."""

    rows: DataFrame
    hot: Sequence = ()
    row_id: str | None = None


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= BROADCAST_BYTES


def lookup(
    rows: DataFrame, row_id: str, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join materialized rows to a lookup table with unique keys. Broadcast it if small, otherwise salt hot keys."""
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(
        JoinSide(rows, hot_keys(rows, key), row_id), JoinSide(lookup_df), key, how
    )


def salted_join(
    left: JoinSide,
    right: JoinSide,
    key: str,
    how: str = "left",
    num_partitions: int | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread them across tasks. Without any, run a plain join.

    Adaptive query execution is not enough here: it does not split the right side of a left join, nor a
    join where one side was just deduplicated on the join key. The right side's hot keys must exist in its rows.

    ``num_partitions`` forces a sort-merge join with at least that many partitions, or with the left side's
    existing partitions if it is already partitioned by the join key.
    """
    hot_left = left.hot
    hot_right = [value for value in right.hot if value is not None]
    left_df = left.rows
    right_df = right.rows.withColumn("_matched", lit(True))
    salt_columns = []
    if hot_left:
        left_df, right_df = _salt_hot_keys(
            left_df, right_df, key, hot_left, left.row_id, "_left_salt"
        )
        salt_columns.append("_left_salt")
    if hot_right:
        right_df, left_df = _salt_hot_keys(
            right_df, left_df, key, hot_right, right.row_id, "_right_salt"
        )
        salt_columns.append("_right_salt")
    if num_partitions:
        right_df = right_df.repartition(num_partitions, key, *salt_columns).hint(
            "merge"
        )
    joined = left_df.join(right_df, [key, *salt_columns], how)
    if hot_right:
        # These keys exist on the right, so a replica with no match for its salt is not a true unmatched row.
        joined = joined.filter(col("_matched") | ~null_safe_isin(key, hot_right))
    return joined.drop("_matched", *salt_columns)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot: Sequence,
    row_id: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of the skewed side, and replicate the other side's matching rows for every salt.

    The salt is a hash of ``row_id``, so a retried task sends each row to the same partition.
    """
    num_salts = 2 * shuffle_partitions(skewed_df)
    is_hot = null_safe_isin(key, hot)
    hashed_salt = when(is_hot, pmod(F.hash(row_id), lit(num_salts))).otherwise(0)
    exploded_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return skewed_df.withColumn(salt_column, hashed_salt), other_df.withColumn(
        salt_column, exploded_salt
    )


def join_group_metrics(
    rows: DataFrame, metrics: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add each group's metrics to its rows, using a null-safe join on ``keys``.

    Without keys, ``metrics`` must be a single row and is evaluated once, as a scalar subquery.
    """
    if not keys:
        metrics_struct = metrics.select(struct("*")).scalar()
        return rows.withColumn("_figures", metrics_struct).select(
            *rows.columns, "_figures.*"
        )
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(metrics.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to the keys of materialized ``rows``, broadcasting them if small to avoid a shuffle."""
    keys_df = rows.select(*keys)
    return join_group_metrics(
        df,
        broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct(),
        keys,
        "left_semi",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_aggregates(
    dfs: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Full outer join aggregates in a single shuffle. Each must have at most one row per key."""
    unioned = union_by_name(dfs)
    metric_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in metric_columns]
    )
