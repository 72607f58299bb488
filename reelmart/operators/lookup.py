"""Skew-aware joins between a fact table and a dimension table of any size."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from reelmart.operators.skew import estimate_hot_key_weights, key_hash_in
from reelmart.settings import BROADCAST_BYTES, shuffle_partitions

# Fixed hash table overhead per row and per value, excluding variable-length data.
ROW_BYTES = 48
VALUE_BYTES = 8


def lookup(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner, semi or anti join without concentrating a hot key in a single task.

    A small dimension is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled
    and hot keys are salted. The join keys must have the same types on both sides. Either input
    may be evaluated more than once, so materialize it first if it is expensive to compute.
    """
    join_keys = list(join_keys)
    estimated_bytes = _estimate_size_bytes(dim_df)
    if estimated_bytes <= fact_df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return fact_df.join(dim_df, join_keys, how)
    if _fits_size_limit(
        dim_df, BROADCAST_BYTES.get(fact_df.sparkSession), estimated_bytes
    ):
        return fact_df.join(broadcast(dim_df), join_keys, how)
    weights = estimate_hot_key_weights(fact_df, join_keys)
    if not weights:
        return fact_df.join(dim_df, join_keys, how)
    num_salts = _salt_count(
        join_keys, weights, shuffle_partitions(fact_df.sparkSession)
    )
    return _salted_join(fact_df, dim_df, join_keys, how, num_salts)


def can_broadcast(dim_df: DataFrame) -> bool:
    """Return whether a dimension's measured size is within the broadcast limit. Intended for SQL joins."""
    return _fits_size_limit(
        dim_df, BROADCAST_BYTES.get(dim_df.sparkSession), _estimate_size_bytes(dim_df)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fits_size_limit(df: DataFrame, max_bytes: int, estimated_bytes: int) -> bool:
    """Return whether `df` fits in `max_bytes`. If estimated not to, check the row count before scanning values."""
    fixed_row_bytes = ROW_BYTES + VALUE_BYTES * len(df.columns)
    lengths = [
        octet_length(
            df[i] if isinstance(field.dataType, AtomicType) else to_json(df[i])
        )
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, (StringType, BinaryType))
        or not isinstance(field.dataType, AtomicType)
    ]
    if (
        lengths
        and estimated_bytes > max_bytes
        and df.count() * fixed_row_bytes > max_bytes
    ):
        return False
    row_bytes = sum(
        (coalesce(length, lit(0)) for length in lengths),
        lit(fixed_row_bytes).cast("long"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _salt_count(
    join_keys: list[str], weights: dict[int, float], max_salts: int
) -> Column:
    """Return the salt count for each row's key: its weight rounded up to a power of two, capped at `max_salts`."""
    hashes_by_count = defaultdict(list)
    for key_hash, weight in weights.items():
        hashes_by_count[min(2 ** math.ceil(math.log2(weight)), max_salts)].append(
            key_hash
        )
    return coalesce(
        *[
            when(key_hash_in(join_keys, hashes), count)
            for count, hashes in hashes_by_count.items()
        ],
        lit(1)
    )


def _salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: list[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    """Join on salted keys, replicating a hot key's dimension rows once per salt value.

    The salt is derived from the fact's input partition ID. Unlike a row hash, it spreads exact
    duplicates across tasks, and unlike a random number, it is stable across task retries.
    """
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        fact_df.withColumn("_salt", spark_partition_id() % num_salts)
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )
