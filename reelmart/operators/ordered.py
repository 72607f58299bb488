"""Skew-aware running aggregates that avoid sorting a hot key in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id, struct

from reelmart.operators.skew import build_hot_key_predicate
from reelmart.storage.folders import materialize

AggregateFunction = Callable[[Column | str], Column]


@dataclass(frozen=True)
class OrderedRows:
    """Builder for ordered window aggregates. Create it with `by`, add columns, then call `rows`.

    Rows with `ordinary` keys use standard window functions that share one shuffle. Rows with
    `hot` keys are range-partitioned into evenly sized slices. Each slice is sorted independently,
    and only one partial aggregate per slice is combined across slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    descending: bool = False

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        source: DataFrame | None = None,
    ) -> Self:
        """Partition by `keys` and sort by `order_by`, which must uniquely identify rows within a key.

        If `df` is expensive to compute, pass its upstream DataFrame as `source` to run hot key
        detection on that instead.
        """
        is_hot = build_hot_key_predicate(df if source is None else source, keys)
        if is_hot is None:
            return cls(keys, order_by, df)
        if source is not None:
            df = materialize(df)
        # Spark resamples range boundaries for each job, so materialize the slices to keep them stable.
        partitioned_df = df.where(is_hot).repartitionByRange(*keys, *order_by)
        return cls(
            keys,
            order_by,
            df.where(~is_hot),
            materialize(partitioned_df.withColumn("_slice", spark_partition_id())),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop("_slice"))
        )

    def where(self, condition: Column | str) -> Self:
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def backwards(self) -> Self:
        return replace(self, descending=not self.descending)

    def with_preceding(
        self, output_col: str, agg_func: AggregateFunction, value: Column
    ) -> Self:
        """Add `agg_func(value)` over all preceding rows with the same key; null for the first row.

        `agg_func` must be `F.sum`, `F.min` or `F.max`. For an as-of join, take the maximum of a
        struct whose first field is a timestamp and that is non-null only on the rows to look up.
        """
        ordinary_df = self.ordinary.withColumn(
            output_col,
            agg_func(value).over(
                _preceding_window(self.keys, self._sorted(self.order))
            ),
        )
        hot_df = (
            None
            if self.hot is None
            else self._preceding_by_slice(output_col, agg_func, value)
        )
        return replace(self, ordinary=ordinary_df, hot=hot_df)

    def with_previous(self, *columns: str) -> Self:
        """Add a `previous` struct holding the previous row's sort columns and `columns`."""
        return self.with_preceding(
            "previous",
            F.min if self.descending else F.max,
            struct(*self.order, *columns),
        )

    def _preceding_by_slice(
        self, output_col: str, agg_func: AggregateFunction, value: Column
    ) -> DataFrame:
        """Compute the running aggregate per slice, seeded by a row that aggregates all preceding slices."""
        across_slices = _preceding_window(self.keys, self._sorted(["_slice"]))
        within_slice = _preceding_window(
            [*self.keys, "_slice"], [col("_is_row"), *self._sorted(self.order)]
        )
        hot_df = self.hot.withColumns({"_value": value, "_is_row": lit(True)})
        seed_df = (
            hot_df.groupBy(*self.keys, "_slice")
            .agg(agg_func("_value").alias("_value"))
            .withColumns(
                {
                    "_value": agg_func("_value").over(across_slices),
                    "_is_row": lit(False),
                }
            )
        )
        return (
            hot_df.unionByName(seed_df, allowMissingColumns=True)
            .withColumn(output_col, agg_func("_value").over(within_slice))
            .where("_is_row")
            .drop("_value", "_is_row")
        )

    def _sorted(self, columns: Sequence[str]) -> list[Column]:
        return [desc(column) if self.descending else asc(column) for column in columns]


def _preceding_window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
