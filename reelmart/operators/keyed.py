"""Top-N and deduplication by key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    min_by,
    row_number,
    struct,
    xxhash64,
)


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a one-based `rank`.

    Spark plans the filter on `row_number` as a partial `WindowGroupLimit`, so each task shuffles at most
    `limit` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` per key, nulls lowest. Tied rows must be exact duplicates."""
    # Lead with a hash: Spark sorts fastest on values with distinct prefixes, which file paths lack.
    partition_cols = [xxhash64(*keys), *keys]
    return top_per_group(
        df, partition_cols, [desc(column) for column in order_by], 1
    ).drop("rank")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value with the highest count. Nulls are included, but ties prefer non-null values."""
    return min_by(value_col, struct(-col(count_col), isnull(value_col), value_col))
