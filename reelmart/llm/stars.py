"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from reelmart.operators.lookup import lookup
from reelmart.storage.folders import materialize


def star_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with the minimum node of its `component`, omitting those minimums.

    Edges point from a node to a smaller neighbour. Both steps need only each node's minimum
    neighbour, which is aggregated and joined back, so no task holds the adjacency list of a
    high-degree node. The edge count never exceeds the input's, and each step is materialized to
    shared storage.
    """
    edges = materialize(
        input_edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
        .distinct()
    )
    while True:
        parents, converged = _find_parents(edges)
        if converged:
            return edges.withColumnRenamed("neighbour", "component")
        edges = _small_star(_large_star(edges, parents))


def _find_parents(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the minimum neighbour of each node that has a smaller one, and whether all such nodes are leaves."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, other)"
    )
    nodes = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("parent"), F.max("other").alias("last")
    )
    observation = Observation()
    children = nodes.where("parent < node").observe(
        observation, count_if(col("parent") != col("last")).alias("inner")
    )
    return materialize(children.drop("last")), not observation.get.get("inner")


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent (minimum neighbour), if it has one."""
    edges_with_parents = lookup(
        edges, parents.withColumnRenamed("node", "neighbour"), ["neighbour"]
    )
    return materialize(
        edges_with_parents.select(
            "node", coalesce("parent", "neighbour").alias("neighbour")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    parents = materialize(edges.groupBy("node").agg(F.min("neighbour").alias("parent")))
    edges_with_parents = lookup(edges, parents, ["node"], "inner")
    return materialize(
        edges_with_parents.selectExpr(
            "IF(neighbour = parent, node, neighbour) AS node", "parent AS neighbour"
        ).distinct()
    )
