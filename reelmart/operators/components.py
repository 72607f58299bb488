"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, struct, xxhash64

from reelmart.operators.lookup import lookup
from reelmart.storage.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the representative node of its `component`.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. Reseeding
    the hash each time shrinks a graph of any shape by a constant factor, so even a long chain takes a
    logarithmic number of iterations, each over fewer edges than the last.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        priority = struct(xxhash64(lit(len(mappings)), "neighbour"), "neighbour")
        mapping = materialize(
            adjacency.groupBy("node").agg(
                min_by("neighbour", priority).alias("component")
            )
        )
        mappings.append(mapping)
        contracted_edges = _relabel(_relabel(edges, "a", mapping), "b", mapping).where(
            "a != b"
        )
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    components = mappings.pop()
    while mappings:
        components = materialize(_relabel(mappings.pop(), "component", components))
    return components.select("node", "component")


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.selectExpr(f"node AS {column}", "component AS label")
    return (
        lookup(df, labels, [column])
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )
