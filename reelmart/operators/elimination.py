"""Parallel Gaussian elimination for sparse linear systems."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelmart.operators.lookup import lookup
from reelmart.storage.folders import materialize

# Elimination stops once a pass removes less than this fraction of the nodes.
MIN_ELIMINATION_SHARE = 0.03


@dataclass(frozen=True)
class LinearSystem:
    """A sparse linear system where each `target` is the sum over its `terms` of `weight` times the `source` value.

    A null `source` marks a constant term. `eliminated` holds the terms of the nodes removed in each pass.
    """

    terms: DataFrame
    eliminated: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame) -> Self:
        return cls(
            edges.select("source", "target", "weight").union(
                nodes.selectExpr("NULL", "node", "base")
            )
        )

    @property
    def nodes(self) -> DataFrame:
        return self.terms.where("source IS NULL").selectExpr(
            "target AS node", "weight AS base"
        )

    @property
    def edges(self) -> DataFrame:
        return self.terms.where("source IS NOT NULL")

    def reduced(self, fill_limit: int) -> Self:
        """Return the system after eliminating most nodes with a fill-in of at most `fill_limit` edges."""
        system = type(self)(materialize(self.terms), self.eliminated)
        node_count = system.nodes.count()
        while node_count:
            system = system._without_cheap_nodes(fill_limit)
            previous_count = node_count
            node_count = system.nodes.count()
            if node_count > (1 - MIN_ELIMINATION_SHARE) * previous_count:
                break
        return system

    def completed(self, values: DataFrame) -> DataFrame:
        """Back-substitute the remaining nodes' `values` to get the `value` of every original `node`."""
        for terms in reversed(self.eliminated):
            resolved_terms = lookup(
                terms, values.withColumnRenamed("node", "source"), ["source"]
            )
            values = materialize(
                values.union(
                    resolved_terms.groupBy("target").agg(
                        expr("sum(weight * coalesce(value, 1))")
                    )
                )
            )
        return values

    def _without_cheap_nodes(self, fill_limit: int) -> Self:
        """Eliminate an independent set of low-fill nodes: those that hash lower than all their low-fill neighbours."""
        adjacency = self.terms.where("source IS DISTINCT FROM target").selectExpr(
            "stack(2, target, source, true, source, target, false) AS (node, other, is_incoming)"
        )
        adjacency = adjacency.where("node IS NOT NULL")
        fill_in = expr(
            "count_if(is_incoming AND other IS NOT NULL) * count_if(NOT is_incoming)"
        )
        candidates = materialize(
            adjacency.groupBy("node")
            .agg(fill_in.alias("added"))
            .where(f"added <= {fill_limit}")
            .select("node")
        )

        priority_sql = {
            column: f"(xxhash64({len(self.eliminated)}, {column}) AS lot, {column} AS node)"
            for column in ("node", "other")
        }
        lower_hash_neighbours = adjacency.where(
            f"other IS NOT NULL AND {priority_sql['other']} < {priority_sql['node']}"
        )
        excluded = (
            lookup(
                lower_hash_neighbours,
                candidates.withColumnRenamed("node", "other"),
                ["other"],
                "semi",
            )
            .select("node")
            .distinct()
        )
        self_loops = (
            self.terms.where("source = target")
            .groupBy("target")
            .agg(F.sum("weight").alias("loop"))
        )
        pivots = (
            candidates.join(excluded, "node", "anti")
            .withColumnRenamed("node", "target")
            .join(self_loops, "target", "left")
        )
        pivot_terms = materialize(
            lookup(
                self.terms.where("source IS DISTINCT FROM target"),
                materialize(pivots),
                ["target"],
                "inner",
            ).selectExpr(
                "source", "target", "weight / (1 - coalesce(loop, 0)) AS weight"
            )
        )

        remaining_terms = lookup(
            self.terms,
            pivot_terms.where("source IS NULL").select("target"),
            ["target"],
            "anti",
        )
        substitutions = pivot_terms.selectExpr(
            "target AS source", "struct(source, weight) AS further"
        )
        substituted_terms = lookup(
            remaining_terms, substitutions, ["source"]
        ).selectExpr(
            "IF(further IS NULL, source, further.source) AS source",
            "target",
            "weight * coalesce(further.weight, 1) AS weight",
        )
        terms = substituted_terms.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )
        return type(self)(materialize(terms), (*self.eliminated, pivot_terms))
