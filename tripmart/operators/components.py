"""Connected components by randomized contraction.

Each iteration merges every node with its first neighbour in a new pseudo-random order, then contracts
the graph to the edges between the resulting groups. A star graph collapses in one iteration, and even a
long chain needs only a logarithmic number of iterations over shrinking tables. Based on
Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.scratch import stage

_POINTER_HOPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by a (``src``, ``dst``) edge.

    Each component is labelled with the id of one of its nodes.
    """
    mappings: list[DataFrame] = []
    while not (edges := stage(_normalize_edges(edges))).isEmpty():
        mappings.append(stage(_assign_local_components(edges, seed=len(mappings))))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "src", mappings[-1]), "dst", mappings[-1]
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    while mappings:
        components = stage(_relabel_nodes(mappings.pop(), "component", components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _assign_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes by pointing each at its lowest-hash neighbour and following the pointers for a few hops.

    Pointer chains quickly reach a two-node cycle, whose smaller node id becomes the group label.
    """
    pointers = stage(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component"))
    )
    groups = pointers
    for _ in range(_POINTER_HOPS):
        groups = _relabel_nodes(
            groups.selectExpr("node", "component", "component AS previous"),
            "component",
            pointers,
        )
    return groups.selectExpr("node", "least(previous, component) AS component")


def _relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, if any. AQE handles skew from high-degree nodes."""
    labels = components.selectExpr(f"node AS {node_col}", "component AS _new_name")
    select_exprs = (
        f"coalesce(_new_name, {name}) AS {name}" if name == node_col else name
        for name in df.columns
    )
    return df.join(labels, node_col, "left").selectExpr(*select_exprs)
