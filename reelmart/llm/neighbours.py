"""Approximate nearest neighbour search by inner product.

Candidate vectors are partitioned into task-sized segments and indexed. Each query block searches
every segment, and the per-segment results are merged into a top-k for each query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from reelmart.llm.arrays import run_start_mask
from reelmart.llm.collisions import LshConfig, search_by_norm_range
from reelmart.operators.keyed import top_per_group
from reelmart.sources.task_io import pickle_module_by_value, repartition_work
from reelmart.storage.folders import materialize

# Each vector is shuffled once per block and each query once per segment, so both are as large as fits in a task.
SEGMENT_VECTORS = 65_536
BLOCK_QUERIES = 65_536

# Approximate size limit for a segment or block, regardless of vector dimension.
PART_BYTES = 32 * 1024 * 1024

# To parallelise small inputs, segments and blocks grow beyond a single index only once there are this many.
MIN_PARTITIONS = 8

RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    hashing: LshConfig = LshConfig(),
    segment_vectors: int = SEGMENT_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate top `k` candidates per `query_id`, with a 1-based `rank`, `vec_id` and `score`.

    Scores are exact inner products in double precision, with ties broken by the smaller id. A query
    never matches its own id, and returns all candidates if there are fewer than `k`. Rows are dropped
    if the id is null or the vector is null, empty, all zeros or contains a null or non-finite value.
    Only vectors of the same dimension are compared. Duplicate rows count once. If an id has several
    vectors, all are candidates but only the first in sort order is a query. Other columns are ignored.
    """
    candidate_df = materialize(
        _select_valid_vectors(candidates, id_column, vector_column).distinct()
    )
    query_df = materialize(
        top_per_group(
            _select_valid_vectors(queries, id_column, vector_column),
            ["id"],
            ["vector"],
            1,
        ).drop("rank")
    )
    num_segments = estimate_partition_count(candidate_df, segment_vectors, hashing)
    num_blocks = estimate_partition_count(query_df, block_queries, hashing)

    group_keys = ("segment", "block", "length")
    candidate_df = candidate_df.withColumns(
        {"segment": _hash_partition_id(num_segments), "length": size("vector")}
    )
    query_df = query_df.withColumns(
        {"block": _hash_partition_id(num_blocks), "length": size("vector")}
    )
    candidate_df = repartition_work(
        candidate_df.withColumn("block", _explode_partition_ids(num_blocks)),
        *group_keys,
    ).groupBy(*group_keys)
    query_df = repartition_work(
        query_df.withColumn("segment", _explode_partition_ids(num_segments)),
        *group_keys,
    ).groupBy(*group_keys)
    matches = candidate_df.cogroup(query_df).applyInArrow(
        lambda segment, block: _search_segment(segment, block, k, hashing),
        "query_id long, vec_id long, score double",
    )
    top_k = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def estimate_partition_count(
    vectors: DataFrame, max_rows: int, hashing: LshConfig
) -> int:
    """Estimate how many partitions the `vector` rows need to stay within the per-task row and byte limits."""
    num_rows, num_elements = vectors.agg(count("*"), F.sum(size("vector"))).first()
    min_parallelism = min(num_rows / hashing.index_vectors, MIN_PARTITIONS)
    return math.ceil(
        max(
            num_rows / max_rows,
            8 * (num_elements or 0) / PART_BYTES,
            min_parallelism,
            1,
        )
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select valid ids and vectors. Floats are upcast only inside tasks, which halves storage and shuffle size."""
    is_float32 = df.select(df[vector_column]).dtypes[0][1] == "array<float>"
    vector = df[vector_column].cast("array<float>" if is_float32 else "array<double>")
    vectors = df.select(df[id_column].cast("long"), vector).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_segment(
    segment: pa.Table, block: pa.Table, k: int, hashing: LshConfig
) -> pa.Table:
    if not len(segment) or not len(block):
        return RESULT_SCHEMA.empty_table()
    query_ids, queries = _to_ids_and_matrix(block)
    ids, scores = zip(
        *search_by_norm_range(
            *_limit_duplicate_vectors(*_to_ids_and_matrix(segment), k),
            query_ids,
            queries,
            k,
            hashing,
        )
    )
    repeated_query_ids = np.repeat(
        query_ids, [len(neighbour_ids) for neighbour_ids in ids]
    )
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
        schema=RESULT_SCHEMA,
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().cast(pa.float64())
    return table["id"].to_numpy(), values.to_numpy().reshape(len(table), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `k + 1` smallest ids per distinct vector. Tie-breaking excludes the rest from any top-k result."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    group_starts = np.flatnonzero(run_start_mask(group_ids[order]))
    selected = order[np.arange(len(order)) - group_starts[group_ids[order]] <= k]
    return ids[selected], vectors[selected]


pickle_module_by_value(__name__)
