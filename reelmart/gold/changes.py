"""Diffs between two builds of the gold tables."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, least, lit, when

from reelmart.functions.engagement import sum_or_zero
from reelmart.gold.store import GoldStore
from reelmart.operators.skew import build_hot_key_predicate
from reelmart.plans.star import STAR_TABLES, StarTable

# Absolute tolerance for comparing doubles, since averages vary slightly with summation order.
TOLERANCE = 1e-9


def diff_gold_tables(before: GoldStore, after: GoldStore) -> DataFrame:
    """Return each table's before and after row counts, plus added, removed, changed and unchanged counts."""
    diffs = [
        diff_table(table, before.read(table), after.read(table))
        for table in STAR_TABLES
    ]
    return reduce(DataFrame.union, diffs)


def diff_table(table: StarTable, before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the row differences between two versions of a table.

    Within each identity key, equal rows are matched first as unchanged, and remaining pairs count as
    changed. Matching is done on counts rather than by joining individual rows.
    """
    combined_df = before.selectExpr("*", "1L AS before", "0L AS after").union(
        after.selectExpr("*", "0L", "1L")
    )
    is_hot_key = build_hot_key_predicate(combined_df, table.identity)
    non_skewed_df = (
        combined_df if is_hot_key is None else combined_df.where(~is_hot_key)
    )
    key_counts = _count_rows_by_key(table, non_skewed_df, table.identity)
    if is_hot_key is not None:
        # To avoid skew, count a hot key's duplicates map-side and distribute its distinct rows across tasks.
        hot_row_counts = (
            combined_df.where(is_hot_key)
            .groupBy(*table.columns)
            .agg(*_row_count_totals())
        )
        exact_cols = [name for name, dtype in before.dtypes if dtype != "double"]
        key_counts = key_counts.union(
            _count_rows_by_key(table, hot_row_counts, exact_cols)
        )

    matched_count = least("before", "after")
    return key_counts.agg(
        lit(table.name).alias("table_name"),
        sum_or_zero("before").alias("rows_before"),
        sum_or_zero("after").alias("rows_after"),
        sum_or_zero(col("after") - matched_count).alias("added"),
        sum_or_zero(col("before") - matched_count).alias("removed"),
        sum_or_zero(matched_count - col("unchanged")).alias("changed"),
        sum_or_zero("unchanged").alias("unchanged"),
    )


def _count_rows_by_key(
    table: StarTable, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `before`, `after` and `unchanged` rows per identity key. One shuffle on `keys` co-locates equal rows."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    exact_cols = [name for name in table.columns if name not in (*keys, *double_cols)]
    if exact_cols or double_cols:
        window = Window.partitionBy(*keys).orderBy(*exact_cols, *double_cols)
        previous = {
            name: lag(name).over(window) for name in (*exact_cols, *double_cols)
        }
        is_equal = {
            name: value.eqNullSafe(col(name)) for name, value in previous.items()
        }
        is_close = {
            name: is_equal[name] | (F.abs(col(name) - previous[name]) <= TOLERANCE)
            for name in double_cols
        }
        flagged_df = df.withColumn(
            "differs",
            when(reduce(and_, (is_equal | is_close).values()), 0).otherwise(1),
        )
        group_id = F.sum("differs").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        df = (
            flagged_df.withColumn("run", group_id)
            .groupBy(*keys, "run")
            .agg(*_row_count_totals())
        )
    return df.groupBy(*table.identity).agg(
        *_row_count_totals(), F.sum(least("before", "after")).alias("unchanged")
    )


def _row_count_totals() -> list[Column]:
    return [F.sum(side).alias(side) for side in ("before", "after")]
