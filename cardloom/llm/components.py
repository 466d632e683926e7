"""Distributed connected components using alternating small-star and large-star steps (after Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardloom.llm.documents import left_join_skewed
from cardloom.sources.scratch import store


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its connected component.

    Each edge must point from a ``node`` to a smaller ``parent``. Roots have no output row of their own.
    Every step is an aggregation and a salted join, so a node's neighbours never have to fit in a single task.
    Each step is materialised, so losing an executor recomputes at most one step.
    """
    edges = store(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_link_to_min_parent(edges))
        edges = store(_link_to_grandparents(edges))
    return edges.withColumnRenamed("parent", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, TRUE AS is_child), (parent AS id, FALSE AS is_child)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined = left_join_skewed(edges, min_parents, ["node"], "parent")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Replace each parent with its own smallest parent, if it has one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", "parent")
    )
    joined = left_join_skewed(edges, min_parents, ["parent"], "node")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()
