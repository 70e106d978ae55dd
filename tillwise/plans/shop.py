"""A semantic layer over the shop's tables that lets jobs query sales by column name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import MONTH, Coverage, Grain
from tillwise.functions.measures import discount_given, coalesce_zero, revenue
from tillwise.operators.joins import (
    HotKeys,
    Merge,
    aggregate,
    aggregate_with_dimension,
    lookup,
    prune_dimension,
)
from tillwise.operators.series import Series
from tillwise.operators.slicing import Members, filter_sales
from tillwise.sources.tables import read_table, require_columns

# The shop's fiscal year starts on 1 April.
FISCAL_START_MONTH = 4

# Common grouping keys for sales.
BRAND = ("brand",)
CATEGORY = ("category",)
PRODUCT = ("product_id",)

# Derived order line columns: name -> (expression builder, required source columns).
_DERIVED: dict[str, tuple[Callable[[], Column], Sequence[str]]] = {
    "revenue": (revenue, ["gross", "discount"]),
    "discount_given": (discount_given, ["gross", "discount"]),
    "units": (lambda: coalesce_zero("quantity"), ["quantity"]),
    "lines": (lambda: F.lit(1), []),
    "order_year": (lambda: F.year("order_date"), ["order_date"]),
    "ship_days": (
        lambda: F.datediff("ship_date", "order_date"),
        ["ship_date", "order_date"],
    ),
}

# Dimension lookups: join key -> (table, attributes), largest table first.
# Territory attributes require a further join from accounts to states.
_TERRITORY = ("state_name", "region_name")
_DIMENSIONS = {
    "order_id": ("order_headers", ("sales_channel",)),
    "customer_id": ("customer_accounts", ("segment", "state_id", *_TERRITORY)),
    "product_id": (
        "products",
        ("category", "brand", "list_price", "weight_g", "launch_date"),
    ),
}
_ATTRIBUTES = {name for _, attributes in _DIMENSIONS.values() for name in attributes}


class _Join(NamedTuple):
    dimension: DataFrame
    key: str
    how: str


@dataclass(frozen=True)
class Shop:
    """The order lines fact table and its dimension tables, read from one folder.

    A column name may be a source column of the lines, a derived one such as ``revenue``, or an
    attribute of the line's header, customer or product. Only the required tables are read and
    validated. Lines with no matching dimension row are kept, with null attributes.

    Set ``is_batch`` when ``lines`` is a small batch: large dimensions are then pruned to the rows
    that the batch references, rather than shuffled.
    """

    folder: str
    lines: DataFrame
    members: Members = field(default_factory=dict)
    needs_header: bool = False
    is_batch: bool = False

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Shop":
        """Create a ``Shop`` over all order lines in the folder."""
        return cls(folder, read_table(spark, folder, "order_lines", ["order_date"]))

    def sliced(
        self,
        start: date | None = None,
        end: date | None = None,
        members: Members | None = None,
    ) -> "Shop":
        """Filter lines to the date range ``[start, end)`` and the allowed values in ``members``."""
        members = members or {}
        line_filters = {
            name: values for name, values in members.items() if name not in _ATTRIBUTES
        }
        dimension_filters = {
            name: [value for value in values if value in self.members.get(name, values)]
            for name, values in members.items()
            if name in _ATTRIBUTES
        }
        derived = {
            name: _DERIVED[name][0]() for name in line_filters if name in _DERIVED
        }
        lines = filter_sales(self.lines.withColumns(derived), start, end, line_filters)
        return replace(self, lines=lines, members={**self.members, **dimension_filters})

    def confirmed(self) -> "Shop":
        """Filter to lines that have a matching order header."""
        return replace(self, needs_header=True)

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns from another table in the folder."""
        return read_table(self.lines.sparkSession, self.folder, name, columns).select(
            *columns
        )

    @cached_property
    def coverage(self) -> Coverage:
        """The date range from the first to the last order date."""
        return Coverage.of(self.sales("order_date"))

    def sales(self, *names: str, **computed: Column) -> DataFrame:
        """Return one row per line, with the named columns and any computed from source columns."""
        required_joins = self._joins(names)
        # Run inner joins first, smallest table first, to reduce the input to later joins.
        inner_joins = [join for join in reversed(required_joins) if join.how == "inner"]
        joins = inner_joins + [join for join in required_joins if join.how == "left"]
        df = self._look_up(self._own_columns(names, joins, computed), joins)
        return df.select(*names, *computed)

    def totals(
        self,
        by: Sequence[str],
        measures: Sequence[str] | Mapping[str, Merge],
        **computed: Column
    ) -> DataFrame:
        """Sum the measures per group, or apply the aggregate function given for each."""
        aggs = (
            measures
            if isinstance(measures, Mapping)
            else dict.fromkeys(measures, F.sum)
        )
        names = [name for name in (*by, *aggs) if name not in computed]
        joins = self._joins(names)
        df = self._own_columns(names, joins, computed)
        # Pre-aggregation reduces join skew only when not grouping by another high-cardinality id.
        if not joins or any(key in by and key != joins[-1].key for key in _DIMENSIONS):
            return aggregate(self._look_up(df, joins), by, aggs)
        dimension, key, how = joins[-1]
        return aggregate_with_dimension(
            self._look_up(df, joins[:-1]), dimension, key, by, aggs, how
        )

    def series(
        self,
        measure: str,
        keys: Sequence[str],
        grain: Grain = MONTH,
        partial: bool = False,
    ) -> Series:
        """Build a measure's time series per key, with incomplete periods only if ``partial``."""
        totals = self.totals(
            [*keys, "period"], [measure], period=grain.start("order_date")
        )
        calendar = (
            self.coverage.touched(grain) if partial else self.coverage.whole(grain)
        )
        return Series(totals.withColumnRenamed(measure, "y"), keys, calendar)

    def _own_columns(
        self,
        names: Sequence[str],
        joins: Sequence[_Join],
        computed: Mapping[str, Column],
    ) -> DataFrame:
        columns, required = dict(computed), []
        for name in (*(join.key for join in joins), *names):
            if name in _DERIVED:
                build_expr, source_columns = _DERIVED[name]
                columns[name] = build_expr()
                required += source_columns
            elif name not in _ATTRIBUTES:
                columns[name] = F.col(name)
                required.append(name)
        lines = require_columns(
            self.lines, "order_lines", list(dict.fromkeys(required))
        )
        return lines.select(*[column.alias(name) for name, column in columns.items()])

    def _joins(self, names: Sequence[str]) -> list[_Join]:
        joins = []
        for key, (table, attributes) in _DIMENSIONS.items():
            columns = [
                name for name in attributes if name in names or name in self.members
            ]
            filters = {
                name: self.members[name] for name in columns if name in self.members
            }
            is_filter = bool(filters) or (key == "order_id" and self.needs_header)
            if columns or is_filter:
                dimension = filter_sales(
                    self._dimension(table, key, columns), members=filters
                )
                if self.is_batch:
                    dimension = prune_dimension(dimension, self.lines, key)
                joins.append(_Join(dimension, key, "inner" if is_filter else "left"))
        return joins

    def _dimension(self, table: str, key: str, columns: Sequence[str]) -> DataFrame:
        territory_columns = [name for name in columns if name in _TERRITORY]
        if not territory_columns:
            return self.table(table, key, *columns)
        account_columns = [
            name for name in columns if name not in (*territory_columns, "state_id")
        ]
        accounts = self.table(table, key, "state_id", *account_columns)
        states = self.table("states", "state_id", *territory_columns)
        return lookup(accounts, states, ["state_id"]).select(key, *columns)

    def _look_up(self, df: DataFrame, joins: Sequence[_Join]) -> DataFrame:
        hot_keys = HotKeys(
            self.lines, {join.key: F.xxhash64(join.key) for join in joins}
        )
        for dimension, key, how in joins:
            df = lookup(df, dimension, [key], how, keys_like=hot_keys, hashed=True)
        return df
