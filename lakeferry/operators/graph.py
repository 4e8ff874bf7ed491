"""Reachability, depth and connected components for a graph given as ``src``, ``dst`` edges.

Each algorithm iterates to a fixed point using path doubling, so a chain of length n takes about
log n iterations. Each iteration is materialized to shared storage, which truncates the lineage and
survives executor loss. Nodes are combined with their edges only in aggregations and joins that
Spark can split, so even a node with a third of all edges does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.skew import join_in_blocks, skew_safe_join
from lakeferry.scratch import materialize, collect_aggregates


def _propagate_terminals(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Propagate terminals from each edge's ``dst`` to its ``src`` if the edge or terminal is new."""
    predecessors = edges.select(
        "src", F.struct(F.col("dst").alias("node"), "is_new").alias("via")
    )
    in_degrees = predecessors.groupBy("via").agg(F.count("*").alias("readers"))
    matching_is_new = F.explode(
        F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))
    )
    candidates = terminals.select(
        F.col("src").alias("node"), matching_is_new.alias("is_new"), "dst"
    )
    candidates = candidates.select(F.struct("node", "is_new").alias("via"), "dst")
    join_inputs = (
        skew_safe_join(df, in_degrees, ["via"], "inner")
        for df in (predecessors, candidates)
    )
    return join_in_blocks(
        *join_inputs, key="via", left_id="src", left_size="readers"
    ).drop("via")


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Drop edges to sink nodes, and redirect edges to a node of out-degree 1 to its successor."""
    successors = edges.groupBy(F.col("src").alias("via")).agg(
        (F.count("*") == 1).alias("moves"), F.max("dst").alias("next")
    )
    joined = skew_safe_join(
        edges.select("src", F.col("dst").alias("via")), successors, ["via"], "inner"
    )
    dst = F.when(F.col("moves"), F.col("next")).otherwise(F.col("via"))
    return joined.groupBy("src", dst.alias("dst")).agg(
        F.bool_and("moves").alias("is_new")
    )


def find_reachable_terminals(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src``, ``dst`` pairs connected by a path ending in an ``is_end`` edge.

    In each iteration, a node inherits the terminals of its successors. Its edge to a successor is
    then dropped if that successor has no non-terminal edges, or advanced if it has exactly one.
    Unlike in a transitive closure, the number of non-terminal edges never grows. Each iteration
    joins and stores only new rows, and the predecessors of a high-degree node are joined to its
    terminals in blocks, one task per block.
    """
    is_terminal = F.col("is_end")
    new_flag = {"is_new": F.lit(True)}
    frontier = materialize(
        edges.select("src", "dst", "is_end").distinct().withColumns(new_flag)
    )
    terminals = frontier.filter(is_terminal)
    while True:
        counts = collect_aggregates(
            frontier, ends=F.count_if(is_terminal), steps=F.count_if(~is_terminal)
        )
        if not (counts.ends and counts.steps):
            return terminals.select("src", "dst")
        internal_edges = frontier.filter(~is_terminal)
        discovered = (
            _propagate_terminals(internal_edges, terminals)
            .distinct()
            .join(terminals, ["src", "dst"], "left_anti")
        )
        compressed = _compress_paths(internal_edges).withColumn("is_end", F.lit(False))
        frontier = materialize(
            discovered.withColumns({"is_end": F.lit(True), **new_flag}).unionByName(
                compressed
            )
        )
        terminals = terminals.withColumn("is_new", F.lit(False)).union(
            frontier.filter(is_terminal)
        )


def _summarize_outgoing_edges(paths: DataFrame) -> DataFrame:
    """Return each node's non-exit edge count, one successor, and max non-exit and exit lengths."""
    is_exit = F.col("dst").isNull()
    return paths.groupBy(F.col("src").alias("node")).agg(
        F.count("dst").alias("open_edges"),
        F.max("dst").alias("next"),
        F.max(F.when(~is_exit, F.col("length"))).alias("to_next"),
        F.max(F.when(is_exit, F.col("length"))).alias("to_exit"),
    )


def compute_node_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the ``depth`` of each ``node``: the number of nodes on the longest path from it.

    Nodes that are on a cycle or can reach one are excluded. Every node gets an edge of length 1 to
    a virtual exit node, represented by a null ``dst``. A node with at most one other edge is
    bypassed by extending its incoming edges along its outgoing ones. This never adds edges, and a
    node is resolved once only its exit edge remains. When no edge leads to a resolved node, all
    remaining nodes are on a cycle or can reach one.
    """
    exit_edges = nodes.select(F.col("node").alias("src"))
    paths = edges.select("src", "dst").unionByName(exit_edges, allowMissingColumns=True)
    # Lengths on a cycle double with every iteration, which would overflow an integer.
    paths = materialize(paths.withColumn("length", F.lit(1.0)))
    length = F.col("length")
    candidate_paths = F.array(
        F.struct("dst", F.when(F.isnull("open_edges"), length).alias("length")),
        F.struct(
            F.col("next").alias("dst"), (length + F.col("to_next")).alias("length")
        ),
        F.struct(F.lit(None).alias("dst"), (length + F.col("to_exit")).alias("length")),
    )
    while True:
        bypassable = (
            _summarize_outgoing_edges(paths)
            .filter(F.col("open_edges") <= 1)
            .withColumnRenamed("node", "dst")
        )
        paths = materialize(
            skew_safe_join(paths, bypassable, ["dst"])
            .select(
                "src",
                F.inline(candidate_paths),
                (F.col("open_edges") == 0).alias("settles"),
            )
            .filter(length.isNotNull())
            .groupBy("src", "dst")
            .agg(F.max(length).alias("length"), F.bool_or("settles").alias("settles"))
        )
        counts = collect_aggregates(
            paths, open_edges=F.count("dst"), progress=F.count_if("settles")
        )
        if not (counts.open_edges and counts.progress):
            resolved = _summarize_outgoing_edges(paths).filter(F.col("open_edges") == 0)
            return resolved.select("node", F.col("to_exit").cast("int").alias("depth"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse_edge)))


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("src").agg(
        F.least("src", F.min("dst")).alias("least")
    )
    return skew_safe_join(edges, min_neighbours, ["src"], "inner")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-leader ``node`` to its ``leader``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every node points directly to its leader.
    """
    oriented_edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while True:
        neighbours = _symmetrize_edges(oriented_edges)
        is_descending = F.col("dst") < F.col("src")
        is_unconverged = F.bool_or(is_descending) & (F.count("*") > 1)
        if (
            neighbours.groupBy("src")
            .agg(is_unconverged.alias("tangled"))
            .filter("tangled")
            .isEmpty()
        ):
            return oriented_edges.toDF("node", "leader")
        large_star = _with_min_neighbour(
            neighbours.filter(~is_descending), neighbours
        ).select("dst", "least")
        large_star = large_star.toDF("src", "dst")
        new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
            F.col("dst")
        )
        small_star = (
            _with_min_neighbour(large_star, large_star)
            .select(new_src, "least")
            .toDF("src", "dst")
        )
        oriented_edges = materialize(small_star.distinct())
