"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations is logarithmic in the longest path, and a component is never collected into a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from tillwise.operators.joins import fits_broadcast, lookup
from tillwise.scratch import materialize

JoinFn = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component. ``links`` is a two-column edge list without self-loops."""
    endpoint_cols = links.columns
    edges = materialize(
        links.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        ).distinct()
    )
    # The edge count never grows, so a graph that is small enough to broadcast stays that way.
    join_fn = _broadcast_join if fits_broadcast(edges) else lookup
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, join_fn)), join_fn)
        )
    roots = edges.select(col("low").alias("high"), "low").distinct()
    return edges.unionByName(roots).select(
        col("high").alias("node"), col("low").alias("component")
    )


def _broadcast_join(
    edges: DataFrame, nodes: DataFrame, on: list[str], how: str
) -> DataFrame:
    return edges.join(broadcast(nodes), on, how)


def _large_star(edges: DataFrame, join_fn: JoinFn) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_fn(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame, join_fn: JoinFn) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_edges = join_fn(edges, min_neighbours, ["high"], "inner").select(
        explode(array("high", "low")).alias("high"), col("least").alias("low")
    )
    return new_edges.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is a leaf (a single edge, to a smaller node) or a root (edges to larger nodes only)."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), count_if(col("end") == "high").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("links") > 1)).isEmpty()
