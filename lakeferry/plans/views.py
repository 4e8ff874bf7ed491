"""View dependency planning. Views store no data, but link tables and must be recreated in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import ddl, status
from lakeferry.functions.names import TABLE_KEY, qualified_table_name
from lakeferry.operators import graph
from lakeferry.operators.skew import skew_safe_join
from lakeferry.scratch import materialize


def _get_catalog_nodes(catalog_ddls: DataFrame) -> DataFrame:
    is_view = ddl.is_view(F.col("ddl")).eqNullSafe(True)
    return catalog_ddls.withColumns(
        {"node": qualified_table_name(), "is_view": is_view}
    )


def _get_view_nodes(catalog_ddls: DataFrame) -> DataFrame:
    return _get_catalog_nodes(catalog_ddls.filter(ddl.is_view(F.col("ddl"))))


def get_view_dependencies(catalog_ddls: DataFrame) -> DataFrame:
    """Return view-to-dependency edges; ``is_view`` is null for dependencies not in the catalog."""
    edges = _get_view_nodes(catalog_ddls).select(
        F.col("node").alias("src"), F.explode(ddl.names_read(F.col("ddl"))).alias("dst")
    )
    catalog_nodes = _get_catalog_nodes(catalog_ddls).select(
        F.col("node").alias("dst"), "is_view"
    )
    return skew_safe_join(edges, catalog_nodes, ["dst"])


def view_creation_order(catalog_ddls: DataFrame) -> DataFrame:
    """Assign each view a ``creation_round`` in topological order; null if blocked by a cycle."""
    dependencies = materialize(get_view_dependencies(catalog_ddls))
    views = _get_view_nodes(catalog_ddls).select(*TABLE_KEY, "node")
    dependency_counts = dependencies.groupBy(F.col("src").alias("node")).agg(
        F.count_if("is_view").cast("int").alias("views_read"),
        F.count_if(F.isnull("is_view")).cast("int").alias("missing_names"),
    )
    return (
        views.join(
            graph.compute_node_depths(views, dependencies.filter("is_view")),
            "node",
            "left",
        )
        .join(dependency_counts, "node", "left")
        .select(
            *TABLE_KEY,
            F.col("depth").alias("creation_round"),
            "views_read",
            "missing_names",
        )
        .fillna(0, ["views_read", "missing_names"])
    )


def blocked_views(
    catalog_ddls: DataFrame, log: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count each view's transitive base tables and how many are not yet bootstrapped."""
    dependencies = get_view_dependencies(catalog_ddls).withColumn(
        "is_end", ~F.col("is_view").eqNullSafe(True)
    )
    base_tables = graph.find_reachable_terminals(dependencies).toDF("node", "base")
    bootstrapped_tables = (
        log.select(*TABLE_KEY, "status_code")
        .unionByName(outcomes.select(*TABLE_KEY, "status_code"))
        .filter(status.has_status_code(status.BOOTSTRAPPED))
        .select(
            F.lower(qualified_table_name()).alias("base"), F.lit(True).alias("arrived")
        )
        .distinct()
    )
    pending_table = F.when(F.isnull("arrived"), F.col("base"))
    view_summary = (
        skew_safe_join(base_tables, bootstrapped_tables, ["base"])
        .groupBy("node")
        .agg(
            F.count("*").alias("base_count"),
            F.count(pending_table).alias("pending_count"),
            F.min(pending_table).alias("first_pending"),
        )
    )
    return (
        _get_view_nodes(catalog_ddls)
        .select(*TABLE_KEY, "node")
        .join(view_summary, "node", "left")
        .drop("node")
        .fillna(0, ["base_count", "pending_count"])
    )


def migration_groups(catalog_ddls: DataFrame) -> DataFrame:
    """Group tables and views for joint cutover by connected component of the dependency graph."""
    edges = get_view_dependencies(catalog_ddls).filter(F.col("is_view").isNotNull())
    members = (
        _get_catalog_nodes(catalog_ddls)
        .join(graph.find_connected_components(edges), "node", "left")
        .select(*TABLE_KEY, F.coalesce("leader", "node").alias("group_name"))
    )
    group_sizes = members.groupBy("group_name").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("db_name").alias("database_count"),
    )
    return skew_safe_join(members, group_sizes, ["group_name"], "inner")
