"""Iterative graph algorithms: root resolution and connected components.

Both need only a logarithmic number of iterations and never collect a node's adjacency list. Each
iteration is materialized to shared storage, so losing an executor costs at most part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.operators.joins import lookup_join
from docforge.storage import materialize_with_metric

JUMPS_PER_PASS = 3
# Up to this many edges, a single task is faster than the four shuffles of a distributed iteration.
MAX_BROADCAST_LINKS = 200_000


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to ``(node, parent)`` edges. Expects at most one edge per node.

    Both columns are null for nodes that are in a cycle or lead into one.

    Uses pointer jumping, so the distance covered grows fourfold per iteration. Each iteration resolves
    at least the shallowest unresolved node of every acyclic path, so any nodes that remain after an
    iteration with no progress can never be resolved.
    """
    paths = edges.toDF("node", "parent").selectExpr(
        "*", "parent AS root", "1L AS depth", "false AS finished"
    )
    paths, unresolved_count = materialize_with_metric(paths, F.count("*"))
    while unresolved_count:
        ancestors = paths.drop("parent").toDF(
            "root", "next_root", "next_depth", "next_finished"
        )
        active_paths = paths.filter("NOT finished")
        for _ in range(JUMPS_PER_PASS):
            active_paths = lookup_join(active_paths, ancestors, "root").selectExpr(
                "node",
                "parent",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_finished, true) AS finished",
            )
        previous_count = unresolved_count
        updated_paths = paths.filter("finished").union(active_paths)
        paths, unresolved_count = materialize_with_metric(
            updated_paths, F.expr("count_if(NOT finished)")
        )
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        "node",
        "parent",
        "if(finished, root, NULL) AS root",
        "if(finished, depth, NULL) AS depth",
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for a two-column undirected edge list.

    Each component is labelled with its minimum node, which has no output row of its own. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    until convergence.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    (edges, edge_count), changed = materialize_with_metric(edges, F.count("*")), True
    while changed:
        edges = edges.coalesce(1) if edge_count <= MAX_BROADCAST_LINKS else edges
        updated_edges = (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(F.expr("max(moved) AS moved"))
        )
        edges, changed = materialize_with_metric(updated_edges, F.count_if("moved"))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges).toDF("low", "lowest"), "low")
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
