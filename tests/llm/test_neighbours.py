"""Tests for collision-counting LSH search against brute-force inner product search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmart.llm import jobs
from reelmart.llm.collisions import (
    HALF_WIDTH,
    CollisionIndex,
    LshConfig,
    search_by_norm_range,
)
from reelmart.llm.neighbours import (
    PART_BYTES,
    SEGMENT_VECTORS,
    nearest_neighbours,
    estimate_partition_count,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_unit_vectors(count: int, dimensions: int) -> np.ndarray:
    vectors = np.random.default_rng(count).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall_at_k(results: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k against the exact neighbours, asserting that ranks and scores are correct."""
    hits = 0
    for query_id in query_ids:
        inner_products = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-inner_products, kind="stable")
            if vec_id != query_id
        ][:k]
        query_rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [inner_products[row.vec_id] for row in query_rows], rel=1e-12
        )
        hits += len({row.vec_id for row in query_rows} & set(expected_ids))
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_job_meets_recall_target(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall_at_k(
            jobs.similar_embeddings(spark, medium_dir).collect(),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )


def test_partitioned_search_handles_varying_norms_and_duplicate_vectors(spark):
    vectors = make_unit_vectors(1_500, 16) * np.random.default_rng(0).lognormal(
        0, 0.5, (1_500, 1)
    )
    vectors[::3] = vectors[np.linalg.norm(vectors, axis=1).argmax()]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    results = nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"),
        vectors_df,
        10,
        segment_vectors=400,
        block_queries=12,
    ).collect()
    assert recall_at_k(results, vectors, range(0, 1_500, 50), 10) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [3.0, -1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        VECTOR_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id = 0 OR vec_id > 3"), vectors_df, 20
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -2.0)])


def test_collision_counts_match_brute_force():
    vectors = make_unit_vectors(200, 8)
    index = CollisionIndex(np.arange(200), vectors, LshConfig(projections=300))
    projected = index.lines[:, :-1] @ vectors.T
    radii = np.array([0.1, 0.7, 50.0])
    in_window = (
        np.abs(projected[:, None, :] - projected[:, :3, None])
        <= HALF_WIDTH * radii[:, None]
    )
    assert (index.collisions(projected[:, :3], radii) == in_window.sum(axis=0)).all()


def test_search_verifies_only_small_fraction_of_vectors(monkeypatch):
    vectors = make_unit_vectors(8_000, 64)
    candidate_counts = []
    original_verify = CollisionIndex._verify

    def verify_spy(index, query, is_candidate, k):
        candidate_counts.append(is_candidate.sum())
        return original_verify(index, query, is_candidate, k)

    monkeypatch.setattr(CollisionIndex, "_verify", verify_spy)
    assert (
        len(
            list(
                CollisionIndex(np.arange(8_000), vectors, LshConfig()).search(
                    np.arange(50), vectors[:50], 20
                )
            )
        )
        == 50
    )
    assert sum(candidate_counts) < 0.15 * 50 * 8_000


def test_multi_index_segment_preserves_recall_and_tie_breaking(spark):
    vectors = make_unit_vectors(3_000, 16).astype(np.float32).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    results = nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"),
        vectors_df,
        10,
        hashing=LshConfig(index_vectors=64),
    ).collect()
    assert recall_at_k(results, vectors, range(0, 3_000, 50), 10) >= 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_low_norm_vectors_are_pruned_before_verification(monkeypatch):
    vectors = make_unit_vectors(1_000, 8)
    searched_ids = set()
    original_verify = CollisionIndex._verify
    vectors[:500] /= 100

    def verify_spy(index, query, is_candidate, k):
        searched_ids.update(index.ids.tolist())
        return original_verify(index, query, is_candidate, k)

    monkeypatch.setattr(CollisionIndex, "_verify", verify_spy)
    search_by_norm_range(
        np.arange(1_000),
        vectors,
        np.arange(20),
        vectors[:20],
        5,
        LshConfig(index_vectors=500),
    )
    assert searched_ids == set(range(500, 1_000))


def test_low_norm_vectors_rank_first_when_all_inner_products_are_negative():
    vectors = np.abs(make_unit_vectors(300, 4)) * np.logspace(0, 6, 300)[:, None]
    query = -np.ones((1, 4))
    ((ids, _),) = search_by_norm_range(
        np.arange(300), vectors, np.array([-1]), query, 5, LshConfig(index_vectors=3)
    )
    assert list(ids) == list(np.argsort(vectors.sum(axis=1))[:5])


def test_partition_count_accounts_for_vector_dimensions(spark):
    high_dim_df = spark.range(3 * PART_BYTES // (8 * 4_096)).selectExpr(
        "array_repeat(double(id), 4096) AS vector"
    )
    assert estimate_partition_count(high_dim_df, SEGMENT_VECTORS, LshConfig()) == 3
