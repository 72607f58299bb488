"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from reelmart.settings import MAX_HOT_KEYS, hot_key_rows

# Expected number of sampled rows for a key exactly at the hot key threshold.
SAMPLES_AT_THRESHOLD = 20


def estimate_hot_key_weights(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to the estimated number of tasks its rows need. Null counts as a key.

    Counts come from a small sample, as in Spark's range partitioning. The result only determines
    the execution strategy, so a bad estimate can affect performance but never correctness.
    """
    spark = df.sparkSession
    threshold = hot_key_rows(spark)
    fraction = min(SAMPLES_AT_THRESHOLD / threshold, 1.0)
    sample_counts = (
        df.selectExpr(f"{_key_hash_sql(keys)} AS key")
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        sample_counts.where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS.get(spark))
    )
    return {key_hash: count / (threshold * fraction) for key_hash, count in hot_keys}


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of `df`, or None if there are none."""
    hashes = estimate_hot_key_weights(df, keys)
    return key_hash_in(keys, hashes) if hashes else None


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
