"""Test skew-safe operators against built-in joins, window functions and Python reference implementations."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id, struct
from reelmart.operators.components import connected_components
from reelmart.operators.fixed_point import solve_fixed_point
from reelmart.operators.keyed import latest_per_key, most_frequent
from reelmart.operators.lookup import lookup
from reelmart.operators.ordered import OrderedRows
from reelmart.operators.skew import build_hot_key_predicate
from tests.brute_force import min_node_by_component
from tests.comparing import assert_same_rows


def make_skewed_df(spark) -> DataFrame:
    """Generate 1,200 rows where half share key 0 and the same `moment`, and a twelfth have a null key."""
    return spark.range(1200, numPartitions=12).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 12 != 1 THEN id % 400 END AS key",
        "IF(id % 2 = 0, 5, id % 7) AS moment",
    )


def test_detects_hot_keys_including_null(spark, large_spark):
    skewed_df = make_skewed_df(large_spark)
    assert {
        row.key
        for row in skewed_df.where(
            build_hot_key_predicate(skewed_df, ["key"])
        ).collect()
    } == {0, None}
    assert build_hot_key_predicate(make_skewed_df(spark), ["key"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_builtin_join(any_spark, how):
    fact_df = make_skewed_df(any_spark)
    dimension_df = any_spark.range(150).selectExpr(
        "nullif(id % 100, 99) AS key", "id AS value"
    )
    assert_same_rows(
        lookup(fact_df, dimension_df, ["key"], how),
        fact_df.join(dimension_df, "key", how),
    )


def test_lookup_spreads_hot_key_across_partitions_when_it_cannot_broadcast(large_spark):
    joined_df = lookup(
        make_skewed_df(large_spark),
        large_spark.range(400).selectExpr("id AS key", "-id AS value"),
        ["key"],
    )
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .where("value = 0")
        .groupBy("task")
        .count()
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert partition_counts_df.count() > 1


def test_ordered_rows_match_builtin_window_functions(any_spark):
    skewed_df = make_skewed_df(any_spark)
    actual_df = (
        OrderedRows.by(skewed_df, ["key"], ["moment", "id"], source=skewed_df)
        .with_previous()
        .where("id % 5 != 0")
        .with_preceding("before", F.sum, col("id"))
        .backwards()
        .with_preceding("after", F.max, col("id"))
        .rows()
    )
    window = Window.partitionBy("key").orderBy("moment", "id")
    expected_df = (
        skewed_df.withColumn("previous", lag(struct("moment", "id")).over(window))
        .where("id % 5 != 0")
        .withColumn(
            "before",
            F.sum("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "after", F.max("id").over(window.rowsBetween(1, Window.unboundedFollowing))
        )
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_hot_key_is_split_evenly_despite_identical_timestamps(large_spark):
    slice_counts_df = (
        OrderedRows.by(make_skewed_df(large_spark), ["key"], ["moment", "id"])
        .hot.groupBy("_slice")
        .count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < 250


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        (None, None, "lowest"),
        (None, 0, "kept"),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "key string, at int, value string"), ["key"], ["at"]
    )
    assert_same_rows(latest_df, [("a", 2, None), (None, 0, "kept")])


def test_most_frequent_allows_null_but_prefers_non_null_on_ties(spark):
    counts = [
        ("tie", None, 2),
        ("tie", "b", 2),
        ("tie", "B", 2),
        ("null", None, 3),
        ("null", "a", 2),
    ]
    counts_df = spark.createDataFrame(counts, "key string, value string, count int")
    assert_same_rows(
        counts_df.groupBy("key").agg(most_frequent("value", "count")),
        [("tie", "B"), ("null", None)],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(300, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    labels = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    expected = min_node_by_component(edges)
    assert len(labels) == len(expected)
    assert min_node_by_component(labels) == expected


def solve_with_spark_and_numpy(
    spark, base: list[float], edges: list[tuple]
) -> tuple[list[float], np.ndarray]:
    coefficients = np.eye(len(base))
    for source, target, weight in edges:
        coefficients[target, source] -= weight
    solution_df = solve_fixed_point(
        spark.createDataFrame(enumerate(base), "node int, base double"),
        spark.createDataFrame(edges, "source int, target int, weight double"),
    )
    return [value for _, value in sorted(solution_df.collect())], np.linalg.solve(
        coefficients, base
    )


def test_fixed_point_matches_direct_solution_on_graph_with_hub(large_spark):
    rng = Random(2)
    edges = [
        (source, target, 0.3)
        for target in range(30)
        for source in (0, *rng.sample(range(1, 30), 2))
    ]
    actual, expected = solve_with_spark_and_numpy(
        large_spark, [rng.random() for _ in range(31)], edges
    )
    assert actual == pytest.approx(expected, rel=1e-7)


def test_fixed_point_propagates_value_to_end_of_long_chain(spark):
    actual, expected = solve_with_spark_and_numpy(
        spark, [1.0] + [0.0] * 1000, [(n, n + 1, 1.0) for n in range(1000)]
    )
    assert actual == pytest.approx(expected, rel=1e-7)


def test_fixed_point_matches_direct_solution_on_long_ladder_graph(spark):
    undirected_edges = [(node, node + 2) for node in range(158)] + [
        (node, node + 1) for node in range(0, 160, 2)
    ]
    edges = [
        (source, target, 1 / 3)
        for edge in undirected_edges
        for source, target in (edge, edge[::-1])
    ]
    actual, expected = solve_with_spark_and_numpy(spark, [1.0] + [0.0] * 159, edges)
    assert actual == pytest.approx(expected, rel=1e-6)
