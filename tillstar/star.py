"""The sales star schema: one fact table, four dimensions, and the joins between them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillstar.operators.joins import JoinSide, fits_broadcast, salted_join
from tillstar.operators.rollups import (
    GroupingSets,
    mark_single_row_items,
    mark_small_items,
)
from tillstar.operators.skew import hot_keys, task_count

SALES = "fact_sales"
CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"
ORDERS = "dim_orders"
CALENDAR = "dim_date"

DIMENSIONS = (CUSTOMERS, PRODUCTS, ORDERS, CALENDAR)
TABLES = (SALES, *DIMENSIONS)

# The fact table's foreign key for each dimension.
FACT_KEYS = {
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    ORDERS: "order_id",
    CALENDAR: "order_date",
}

Transform = Callable[[DataFrame], DataFrame]


class Star:
    """The five tables of the star schema, each loaded or derived lazily on first access.

    The raw exports, the cleaned warehouse, the staging layer and the BI model are all instances of this class.
    They differ in the transforms applied to each table with :meth:`derive`.

    ``deduplicated`` lists the tables known to have no heavy duplication on their own key (``order_id`` for the
    fact table), so joins can skip hot key detection on it. ``stored`` is the star that this one was derived
    from, whose table sizes can be estimated without computing them.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        deduplicated: Collection[str] = (),
        stored: Star | None = None,
    ):
        self.table = cache(load_table)
        self._deduplicated = frozenset(deduplicated)
        self._stored = stored or self
        self._hot_keys = cache(self._find_hot_keys)

    @classmethod
    def of(cls, deduplicated: Collection[str] = (), **tables: DataFrame) -> Star:
        """Build a star from DataFrames keyed by table name."""
        return cls(tables.__getitem__, deduplicated)

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    def derive(
        self, deduplicated: Collection[str] = (), **transforms: Transform
    ) -> Star:
        """Return a new star with a transform applied to each named table. Other tables pass through unchanged."""

        def load_table(name: str) -> DataFrame:
            return (
                transforms[name](self.table(name))
                if name in transforms
                else self.table(name)
            )

        return Star(load_table, self._deduplicated.union(deduplicated), self._stored)

    def derive_keeping_keys(self, **transforms: Transform) -> Star:
        """Like :meth:`derive`, but reuse cached hot keys. Transforms must preserve every dimension row and its key."""
        derived = self.derive(**transforms)
        derived._hot_keys = self._hot_keys
        return derived

    def joined(self, *dimensions: str, how: str = "left") -> DataFrame:
        """Join the fact table to the given dimensions, returning one row per combination of matches.

        ``how`` is ``"left"`` or ``"inner"``. A dimension is broadcast only if its stored size allows; otherwise
        both sides are shuffled with their hot keys salted, and the partition count scales with the fact table.
        List the orders dimension first for a cleaned fact table: it is already partitioned by order, so that join
        does not reshuffle it. A dimension with its own hot key is joined last, because the fan-out would skew
        every later join.
        """
        rows = self.sales
        for name in sorted(dimensions, key=self._multiplies_a_sale):
            rows = self._join(rows, name, how)
        return rows

    def spread(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition fact-sized data by a non-skewed key, scaling the partition count with the fact table."""
        num_partitions = task_count(self._stored.sales)
        return (
            rows.repartition(num_partitions, key)
            if num_partitions
            else rows.repartition(key)
        )

    def gathered(self, dimension: str) -> Star:
        """Return this star with a large dimension pre-partitioned by its join key.

        Aggregating it by key then reuses the join's partitioning: it needs no extra shuffle, and no task holds a whole
        input split. A dimension with a hot key is left unchanged, so that the key is aggregated before the shuffle.
        """
        key = FACT_KEYS[dimension]

        def repartition_by_join_key(rows: DataFrame) -> DataFrame:
            num_partitions = (
                None if self._is_small(dimension) else task_count(self._stored.sales)
            )
            return (
                rows.repartition(num_partitions, key)
                if num_partitions and not self._stored._hot_keys(dimension, key)
                else rows
            )

        return self.derive(**{dimension: repartition_by_join_key})

    def mark_lone_orders(self, lines: DataFrame) -> DataFrame:
        """Flag single-line orders so that ``count_distinct_items`` holds only multi-line orders in memory."""
        return mark_single_row_items(
            lines,
            "order_id",
            self._hot_keys(SALES, "order_id"),
            _get_row_id_column(lines),
        )

    def mark_short_orders(
        self, lines: DataFrame, grouping_sets: GroupingSets
    ) -> DataFrame:
        """Prepare joined lines for order counts across grouping sets, so only large and hot orders keep their ID."""
        return mark_small_items(
            lines,
            "order_id",
            self._hot_keys(SALES, "order_id"),
            _get_row_id_column(lines),
            grouping_sets,
        )

    def _join(self, rows: DataFrame, dimension: str, how: str) -> DataFrame:
        key = FACT_KEYS[dimension]
        dim_df = (
            self.table(dimension)
            .drop("received_at")
            .withColumnsRenamed({"line_no": "_line", "date": key})
        )
        if self._is_small(dimension):
            return rows.join(broadcast(dim_df.drop("_line")), key, how)
        fact_side = JoinSide(rows, self._hot_keys(SALES, key), _get_row_id_column(rows))
        dim_side = JoinSide(dim_df, self._hot_keys(dimension, key), "_line")
        return salted_join(
            fact_side, dim_side, key, how, task_count(self._stored.sales)
        ).drop("_line")

    def _is_small(self, dimension: str) -> bool:
        return fits_broadcast(self._stored.table(dimension))

    def _multiplies_a_sale(self, dimension: str) -> bool:
        dim_hot_keys = (
            []
            if self._is_small(dimension)
            else self._hot_keys(dimension, FACT_KEYS[dimension])
        )
        return any(key is not None for key in dim_hot_keys)

    def _find_hot_keys(self, table: str, key: str) -> list:
        if table == CALENDAR or (
            table in self._deduplicated and key == FACT_KEYS.get(table, "order_id")
        ):
            return []
        if table == SALES and self._stored is not self:
            # A derived fact table may need a shuffle to compute, and has roughly the same hot keys as the stored one.
            return self._stored._hot_keys(table, key)
        return hot_keys(self.table(table), key)


def _get_row_id_column(sales: DataFrame) -> str:
    return "line_no" if "line_no" in sales.columns else "order_id"
