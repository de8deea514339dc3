"""Connected components of a graph given as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from thawline.operators.joins import join_by_key
from thawline.sources.scratch import LoopState


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`id`, `component_id`) for each vertex connected to a smaller id in a two-column edge list.

    Each iteration points every vertex at its smallest neighbour's smallest neighbour and moves its other
    edges to that neighbour (Liu and Tarjan, 2019), so the iteration count is logarithmic in the
    component size. Uses only aggregations and joins, and never collects a vertex's adjacency list.
    """
    state = LoopState(edge_list.sparkSession)
    edges = state.replace(_orient_edges(edge_list, *map(col, edge_list.columns)))
    while not _is_star_forest(edges):
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        with_parents = join_by_key(
            join_by_key(edges, parents, "high"),
            parents.toDF("low", "low_parent"),
            "low",
            "left",
        )
        new_src = when(col("low") == col("parent"), col("high")).otherwise(
            col("parent")
        )
        edges = state.replace(
            _orient_edges(with_parents, new_src, coalesce("low_parent", "low"))
        )
    return edges.toDF("id", "component_id")


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an edge to a smaller id has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("downward", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("downward").alias("downward"), count("*").alias("n")
    )
    return degrees.filter((col("downward") == 1) & (col("n") > 1)).count() == 0
