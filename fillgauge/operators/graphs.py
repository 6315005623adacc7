"""Graph algorithms whose iteration count grows logarithmically with the longest path.

Each iteration is materialized to shared storage, so losing an executor costs at most part of one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.scratch import materialize_with_counts, release


def find_roots(edges: DataFrame) -> DataFrame:
    """For each unique ``node``, follow ``parent`` to the ``root`` and count the edges as ``depth``.

    A root is a node whose parent is null or not a node. Nodes on a cycle or leading into one get nulls.

    Uses pointer jumping: each iteration moves a node's pointer to its target's target, doubling the distance
    covered. Resolved nodes leave the working set. If an iteration resolves none, only cycles remain.
    """
    nodes = edges.select(col("node").alias("parent"), lit(True).alias("has_parent"))
    is_root = col("has_parent").isNull()
    # Most nodes have no parent. Exclude them from the join, which would shuffle all null keys to one task.
    joined = lookup_join(edges.filter("parent is not null"), nodes, ["parent"])
    initial_pointers = union_by_name(joined, edges.filter("parent is null")).select(
        "node",
        when(is_root, col("node")).otherwise(col("parent")).alias("target"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("done"),
    )
    count_conditions = {"finished": col("done"), "open": ~col("done")}
    pointers, counts = materialize_with_counts(
        initial_pointers, "chains", count_conditions
    )
    resolved = pointers.filter("done")
    while counts["open"] and counts["finished"]:
        unresolved = pointers.filter(~col("done"))
        target_pointers = union_by_name(resolved, unresolved).select(
            col("node").alias("target"),
            struct("target", "depth", "done").alias("ahead"),
        )
        next_pointers = lookup_join(
            unresolved, target_pointers, ["target"], "inner"
        ).select(
            "node",
            "ahead.target",
            (col("depth") + col("ahead.depth")).alias("depth"),
            "ahead.done",
        )
        pointers, counts = materialize_with_counts(
            next_pointers, "chains", count_conditions
        )
        resolved = union_by_name(resolved, pointers.filter("done"))
    roots = resolved.select("node", col("target").alias("root"), "depth")
    return union_by_name(roots, pointers.filter(~col("done")).select("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its minimum reachable node, as ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count, until every component is a star.
    """
    stars = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    ).filter("high > low")
    count_conditions = {"open": _violates_star_condition()}
    neighbours, counts = materialize_with_counts(
        _with_min_neighbour(stars), "components", count_conditions
    )
    while counts["open"]:
        previous = neighbours
        stars = _small_star(_large_star(neighbours))
        neighbours, counts = materialize_with_counts(
            _with_min_neighbour(stars), "components", count_conditions
        )
        release(previous)
    return neighbours.select("node", col("least").alias("component")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the minimum of the source node and its neighbours as ``least``."""
    both_directions = explode(create_map("high", "low", "low", "high")).alias(
        "node", "other"
    )
    neighbours = edges.distinct().select(both_directions)
    min_neighbours = neighbours.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    return lookup_join(neighbours, min_neighbours, ["node"])


def _violates_star_condition() -> Column:
    """Flag edges that violate the star condition: each node is the centre or has the centre as its only neighbour."""
    return (col("node") != col("least")) & (col("other") != col("least"))


def _large_star(neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return neighbours.filter("other > node").select(
        col("other").alias("high"), col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lookup_join(edges, min_neighbours, ["high"]).select(
        source_node.alias("high"), col("least").alias("low")
    )
