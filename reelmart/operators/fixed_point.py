"""Distributed fixed-point solver for `value = base + weighted sum of the neighbours' values` on a graph."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr, lit

from reelmart.operators.elimination import LinearSystem
from reelmart.operators.lookup import lookup
from reelmart.settings import EDGES_PER_RELAY
from reelmart.storage.folders import materialize

STEPS_PER_CYCLE = 8
ITERATES = [f"x{step}" for step in range(STEPS_PER_CYCLE + 1)]

# If more than this fraction of the residual remains after a cycle, long paths are slowing convergence.
SLOW_PROGRESS_THRESHOLD = 0.5

# Initial limit on fill-in, the number of edges that eliminating a node may add.
INITIAL_FILL_LIMIT = 16


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Solve for each `node`'s `value`: its `base` plus the weighted sum of `source` values over incoming edges.

    `nodes` has the columns `node` and `base`, and `edges` has `source`, `target` and `weight`.
    Weights must be non-negative, and fixed-point iteration must converge, however slowly.

    Each cycle runs eight iterations in one Spark job, then takes the combination of those iterates
    that minimises the residual (reduced rank extrapolation). This needs far fewer shuffles than
    plain iteration. Only the sums for an 8x8 Gram matrix are collected to the driver.

    Values propagate one edge per iteration. When that is too slow, as on a crawler's path through
    a whole catalogue, low-degree nodes are eliminated exactly. Each further slow cycle raises the
    fill-in limit, so the solver always terminates, in the worst case as a direct solver.
    """
    system = LinearSystem.of(nodes, edges)
    fill_limit = INITIAL_FILL_LIMIT
    values, converged = _iterate(
        nodes.withColumn("value", col("base")), edges, tolerance
    )
    while not converged:
        system = system.reduced(fill_limit)
        fill_limit = 4 * fill_limit
        values, converged = _iterate(
            system.nodes.join(values, "node"), system.edges, tolerance
        )
    return system.completed(values)


def _iterate(
    nodes: DataFrame, edges: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Iterate until the residual is within `tolerance` or progress stalls, and return (values, converged)."""
    values, edges = _with_relays(nodes, edges)
    edges_with_loops = materialize(
        edges.union(values.selectExpr("node", "node", "NULL"))
    )
    residual = math.inf
    while True:
        iterates = values.selectExpr("node", "base", "value AS x0")
        for step in range(1, len(ITERATES)):
            iterates = _add_next_iterate(iterates, edges_with_loops, step)
        iterates = materialize(iterates)

        previous_residual = residual
        weights, residual = _minimize_residual(iterates)
        if not math.isfinite(residual):
            raise ValueError("the values grow without bound")
        values = iterates.selectExpr(
            "node", "base", f"{_weighted_sum_sql(weights, ITERATES[1:])} AS value"
        )
        if (
            residual <= tolerance
            or residual > SLOW_PROGRESS_THRESHOLD * previous_residual
        ):
            return (
                values.where("node.relay = 0").selectExpr("node.id AS node", "value"),
                residual <= tolerance,
            )


def _with_relays(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce skew by spreading each hub's outgoing edges across relay nodes that replicate its value.

    Node keys become (`id`, `relay`) structs, where `relay` acts as a salt and is 0 for original nodes.
    """
    relay_count = ceil(count("*") / EDGES_PER_RELAY.get(edges.sparkSession))
    hubs = materialize(
        edges.groupBy("source").agg(relay_count.alias("relays")).where("relays > 1")
    )
    relays = hubs.selectExpr("source", "explode(sequence(1, relays)) AS relay")
    relay_sql = "coalesce(1 + pmod(xxhash64(target), relays), 0)"
    salted_edges = lookup(edges, hubs, ["source"]).select(
        _node_struct("source", relay_sql), _node_struct("target"), "weight"
    )
    hub_to_relay_edges = relays.select(
        _node_struct("source"), _node_struct("source", "relay"), lit(1.0)
    )
    relay_nodes = relays.select(_node_struct("source", "relay"), lit(0.0), lit(0.0))
    all_nodes = nodes.select(_node_struct("node"), "base", "value").union(relay_nodes)
    return all_nodes.toDF("node", "base", "value"), salted_edges.union(
        hub_to_relay_edges
    ).toDF("source", "target", "weight")


def _node_struct(id_col: str, relay_sql: str = "0L") -> Column:
    return expr(f"named_struct('id', {id_col}, 'relay', {relay_sql})")


def _add_next_iterate(
    iterates: DataFrame, edges_with_loops: DataFrame, step: int
) -> DataFrame:
    """Add the next iterate column, carrying each node's existing columns through its null-weight self-loop.

    With a sort-merge join, the edges are shuffled once for all steps and the nodes keep their
    partitioning from the previous step, so each step costs one shuffle.
    """
    state_cols = ["base", *ITERATES[:step]]
    return (
        iterates.join(edges_with_loops.hint("merge"), expr("node = source"))
        .groupBy(col("target").alias("node"))
        .agg(
            *[
                expr(f"max(IF(weight IS NULL, {name}, NULL)) AS {name}")
                for name in state_cols
            ],
            expr(f"sum(coalesce(weight * {state_cols[-1]}, base)) AS {ITERATES[step]}"),
        )
    )


def _weighted_sum_sql(weights: list[float], columns: list[str]) -> str:
    return " + ".join(f"{weight!r}D * {name}" for weight, name in zip(weights, columns))


def _minimize_residual(iterates: DataFrame) -> tuple[list[float], float]:
    """Return the weights, summing to 1, that minimise the residual, along with the relative residual norm."""
    deltas = [f"({current} - {previous})" for previous, current in pairwise(ITERATES)]
    rows, columns = np.triu_indices(STEPS_PER_CYCLE)
    dot_product_exprs = [
        f"sum({deltas[row]} * {deltas[column]})" for row, column in zip(rows, columns)
    ]
    *dot_products, squared_norm = iterates.selectExpr(
        *dot_product_exprs, f"sum(pow({ITERATES[-1]}, 2))"
    ).first()
    if not dot_products[-1] or not squared_norm:
        return [0.0] * (STEPS_PER_CYCLE - 1) + [1.0], 0.0

    gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    gram[rows, columns] = gram[columns, rows] = dot_products
    # Successive deltas are nearly collinear. A small ridge term keeps the matrix non-singular.
    gram += np.diag(1e-14 * np.diag(gram) + 1e-32 * squared_norm)
    weights = np.linalg.solve(gram, np.ones(STEPS_PER_CYCLE))
    weights /= weights.sum()
    return weights.tolist(), float(
        np.sqrt(abs(weights @ gram @ weights) / squared_norm)
    )
