"""Graph traversal over links between ids. Both operators converge in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.operators.relational import join_lookup
from phreatic.sources.files import materialize


def find_roots(pointers: DataFrame, length: str = "1") -> DataFrame:
    """Resolve each node's root by following ``node`` -> ``target`` pointers (one per node) to an id without one.

    Returns ``node``, ``root`` and the number of ``hops``; the last two are null if the path leads into a cycle.
    ``length`` is a SQL expression for each pointer's weight in hops. A null target yields a null root.
    Pointer jumping doubles the distance covered in each iteration. Node depths are contiguous, so once an
    iteration resolves no new nodes, the remaining ones can never reach a root.
    """
    nodes = pointers.select(F.col("node").alias("target"), F.lit(False).alias("home"))
    state = materialize(
        join_lookup(pointers, nodes, "target", "left").selectExpr(
            "node",
            "target",
            f"bigint({length}) AS hops",
            "coalesce(home, true) AS home",
        )
    )
    unresolved_count = state.filter("NOT home").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        successors = state.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "home").alias("ahead"),
        )
        advanced = join_lookup(
            state.filter("NOT home"), successors, "target"
        ).selectExpr(
            "node",
            "ahead.target AS target",
            "hops + ahead.hops AS hops",
            "ahead.home AS home",
        )
        state = materialize(state.filter("home").unionByName(advanced))
        unresolved_count, previous_count = (
            state.filter("NOT home").count(),
            unresolved_count,
        )
    return state.selectExpr(
        "node", "if(home, target, NULL) AS root", "if(home, hops, NULL) AS hops"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in undirected ``(a, b)`` links to its component's minimum id, omitting that node itself.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never exceeds that of the input, and each node's
    minimum neighbour is found by aggregation, so no adjacency list is collected in a single task.
    """
    edges = materialize(
        links.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum id among the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        join_lookup(edges, min_neighbours, "low", "left")
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum id among them."""
    joined = join_lookup(edges, _get_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(hangs) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
