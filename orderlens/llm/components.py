"""Connected components of a graph stored as an edge list of (``high``, ``low``) node pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from orderlens.llm.corpus import (
    coalesce_summary,
    materialize_with_metric,
    materialize_summary,
)
from orderlens.operators.joins import join_lookup


def build_spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to stars that connect each component's smallest node to all its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[parent[children]]])


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s ``degree`` and ``parent``, the minimum of the node and its neighbors."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect node-to-parent edges to the grandparent, and all other edges to the parents of their endpoints."""
    for endpoint in ("high", "low"):
        edges = join_lookup(
            edges,
            parents.toDF(endpoint, f"{endpoint}_parent", "degree"),
            [endpoint],
            "degree",
        ).drop("degree")
    src = when(col("low") == col("high_parent"), col("high")).otherwise(
        col("high_parent")
    )
    redirected = edges.select(
        greatest(src, "low_parent").alias("high"), least(src, "low_parent").alias("low")
    )
    return redirected.filter("high > low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest node reachable from it.

    Uses Liu and Tarjan's connect, shortcut and alter algorithm. It iterates until every component is a star, which
    takes a number of rounds logarithmic in the longest path. The edge count never grows, and edges of high-degree
    nodes use a broadcast join to avoid partition skew.
    """
    is_unconverged = (col("parent") < col("node")) & (col("degree") > 1)
    while True:
        edges = materialize_summary(edges.distinct())
        parents, unconverged_count = materialize_with_metric(
            coalesce_summary(_find_parents(edges)), count_if(is_unconverged)
        )
        if not unconverged_count:
            return parents.select("node", col("parent").alias("component"))
        edges = _shortcut_edges(edges, parents)
