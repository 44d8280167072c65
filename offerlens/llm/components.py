"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerlens.functions import named
from offerlens.llm.scratch import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Return ``node, root`` for each non-root node of the edge list ``a, b``. A component's root is its smallest node.

    The edge count never grows, even long chains converge in a roughly logarithmic number of iterations, and a
    node's neighbours are only aggregated, never collected into a list.
    """
    edges = store(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        edges_by_node = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, below)"
        ).groupBy("node")
        parents = edges_by_node.agg(
            *named(parent="min(below)", n_edges="count(*)")
        ).filter("parent IS NOT NULL")
        parents = store(parents)
        if parents.filter("n_edges > 1").isEmpty():
            return parents.selectExpr("node", "parent AS root")

        large_star = edges.join(
            parents.selectExpr("node AS low", "parent"), "low", "left"
        )
        large_star = large_star.selectExpr("high", "coalesce(parent, low) AS low")
        min_neighbours = large_star.groupBy("high").agg(*named(least="min(low)"))
        edges = large_star.join(min_neighbours, "high").selectExpr(
            "IF(low = least, high, low) AS high", "least AS low"
        )
        edges = store(edges.distinct())
