"""Iterative graph algorithms whose iteration count is logarithmic in the size of the graph.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tapemart.operators.skew import prepare_for_skew_join
from tapemart.session import materialize


def connected_components(memberships: DataFrame, node: str, link: str) -> DataFrame:
    """Group nodes that share a ``link`` value, directly or transitively.

    Returns ``node`` and ``component``, the minimum node of its component. The minimum nodes themselves are omitted.
    Nodes that share a link are connected only to that link's minimum node, never pairwise.
    """
    members = memberships.select(
        col(link).alias("link"), col(node).alias("child")
    ).distinct()
    edges = members.join(
        prepare_for_skew_join(
            members.groupBy("link").agg(F.min("child").alias("parent"))
        ),
        "link",
    )
    return contract_to_stars(edges).toDF(node, "component")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges from a ``child`` to a smaller ``parent`` until every parent is the minimum of its component.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    while True:
        edges = materialize(
            edges.filter("child != parent").select("child", "parent").distinct(),
            "edges",
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    grandparents = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = edges.join(prepare_for_skew_join(grandparents), "parent", "left")
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each child, and all its other parents, to its minimum parent."""
    min_parents = prepare_for_skew_join(
        edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    )
    return edges.join(min_parents, "child").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def resolve_pointer_chains(pointers: DataFrame, node: str, successor: str) -> DataFrame:
    """Resolve each node to the end of its successor chain by pointer doubling. Each node has at most one successor.

    Adds ``final`` and ``hops``, which are null if the chain leads into a cycle.
    """
    paths = pointers.selectExpr(
        node, successor, f"{successor} AS final", "1L AS hops", "false AS arrived"
    )
    paths = materialize(paths, "walks")
    unresolved_count = paths.count()
    while unresolved_count:
        next_hops = paths.selectExpr(
            f"{node} AS final", "final AS next", "hops AS more", "arrived AS ends"
        )
        extended_paths = paths.join(next_hops, "final", "left").selectExpr(
            node,
            successor,
            "coalesce(next, final) AS final",
            "hops + coalesce(more, 0) AS hops",
            "coalesce(ends, true) AS arrived",
        )
        paths = materialize(extended_paths, "walks")
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT arrived").count()
        # A chain has a node at every distance from its end, so if no path was resolved, the rest lead into cycles.
        if unresolved_count == previous_count:
            break
    return paths.selectExpr(
        node,
        successor,
        "if(arrived, final, NULL) AS final",
        "if(arrived, hops, NULL) AS hops",
    )
