"""Skew-resistant lag, lead, row number and running total within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civicprep.operators.joins import join_lookup
from civicprep.sources.folders import materialize

MAX_GROUP_ROWS = 50_000

_PARTITION_ID = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over groups of rows whose sort order has no ties.

    A window sends a whole group to one task, so groups above ``MAX_GROUP_ROWS`` are first range
    partitioned into consecutive slices. Windows then run per slice, and one summary row per slice
    propagates values across slice boundaries. If no group is that large, plain windows are used.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, sorted ascending by ``order`` with nulls first.

        Group sizes are counted eagerly. ``sized_by`` may be a DataFrame that is cheaper to count and
        has about as many rows per key or more, such as the input before deduplication.
        """
        sizes_df = (df if sized_by is None else sized_by).groupBy(*keys).count()
        hot_keys = sizes_df.where(F.col("count") > MAX_GROUP_ROWS).select(*keys)
        if hot_keys.isEmpty():
            return cls(df, keys, order)
        hot_keys = materialize(hot_keys)
        sliced_df = _range_partition(
            join_lookup(df, hot_keys, keys, "left_semi"), keys, order
        )
        return cls(
            join_lookup(df, hot_keys, keys, "left_anti").unionByName(
                sliced_df, allowMissingColumns=True
            ),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._rows.drop(_PARTITION_ID)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition``; later window operations see only the remaining rows."""
        filtered_df = self._rows.where(condition)
        return replace(
            self, _rows=materialize(filtered_df) if self._is_sliced else filtered_df
        )

    def with_previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the previous row; null in a group's first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of ``columns`` from the next row; null in a group's last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_number(self, name: str) -> OrderedGroups:
        """Number each group's rows from 1, as bigint."""
        return self.with_running_total(name, F.lit(1))

    def with_running_total(self, name: str, amount: Column) -> OrderedGroups:
        """Add the inclusive running total of ``amount``, which must not be null."""
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._rows.withColumn(name, F.sum(amount).over(running_window))
        if self._is_sliced:
            preceding_total = F.sum("_summary").over(self._across_slices) - F.col(
                "_summary"
            )
            df = self._carry(df, F.sum(amount), preceding_total)
            df = df.withColumn(
                name, F.col(name) + F.coalesce("_carried", F.lit(0))
            ).drop("_carried")
        return replace(self, _rows=df)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_fn: Callable
    ) -> OrderedGroups:
        df = self._rows.withColumn(name, offset_fn(value).over(self._within_slice))
        if self._is_sliced:
            boundary_value = boundary_fn(value, F.struct(*self._order))
            df = self._carry(
                df, boundary_value, offset_fn("_summary").over(self._across_slices)
            )
            df = df.withColumn(name, F.coalesce(name, "_carried")).drop("_carried")
        return replace(self, _rows=df)

    def _carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        """Aggregate each slice, derive ``_carried`` from its group's summaries, and join it back to its rows."""
        slice_keys = [*self._keys, _PARTITION_ID]
        summaries_df = (
            self._rows.where(F.col(_PARTITION_ID).isNotNull())
            .groupBy(*slice_keys)
            .agg(summary_expr.alias("_summary"))
        )
        return join_lookup(
            df,
            materialize(summaries_df.select(*slice_keys, carry_expr.alias("_carried"))),
            slice_keys,
        )

    @property
    def _is_sliced(self) -> bool:
        return _PARTITION_ID in self._rows.columns

    @property
    def _within_slice(self) -> WindowSpec:
        slice_keys = [*self._keys, _PARTITION_ID] if self._is_sliced else self._keys
        return Window.partitionBy(*slice_keys).orderBy(*self._order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_PARTITION_ID)


def with_sort_rank(
    df: DataFrame, order: Sequence[str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 by ``order``, over the whole table or within a few large groups."""
    return with_sorted_total(df, order, name, F.lit(1), keys)


def with_sorted_total(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    amount: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``amount`` by ``order``, over the whole table or within groups of any size."""
    if not keys:
        return with_sorted_total(
            df.withColumn("_whole", F.lit(True)), order, name, amount, ["_whole"]
        ).drop("_whole")
    return (
        OrderedGroups(_range_partition(df, keys, order), keys, order)
        .with_running_total(name, amount)
        .rows
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give every consumer the same partition ids.
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _PARTITION_ID, F.spark_partition_id()
        )
    )
