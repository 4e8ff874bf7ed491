"""Destination-side job: recreate views whose dependencies exist and report those still blocked."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable
from operator import attrgetter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeferry.functions import ddl, status
from lakeferry.functions.names import TABLE_KEY, qualified_table_name
from lakeferry.jobs.pool import DEFAULT_CONCURRENCY, format_error, store_results
from lakeferry.operators import graph
from lakeferry.scratch import materialize
from lakeferry.sources.catalog import Catalog

VIEW_OUTCOMES_SCHEMA = (
    "db_name string, table_name string, outcome string, reason string"
)
CREATED = "created"
BLOCKED = "blocked"
FAILED = "failed"
NOT_FOUND = "TABLE_OR_VIEW_NOT_FOUND"


def assign_creation_rounds(definitions: DataFrame) -> DataFrame:
    """Assign each view in ``definitions`` a creation ``round`` later than the views it references.

    The round is null for views that are part of a reference cycle or depend on one.
    """
    views = definitions.filter(F.isnull("ddl") | ~ddl.is_table(F.col("ddl")))
    views = views.withColumn("node", F.lower(qualified_table_name()))
    references = views.select(
        "node", F.explode(ddl.extract_table_references(F.col("ddl")))
    ).toDF("src", "dst")
    view_nodes = views.select(F.col("node").alias("dst"))
    edges = references.filter(F.col("src") != F.col("dst")).join(
        view_nodes, "dst", "left_semi"
    )
    views_with_depth = views.join(
        graph.compute_node_depths(views, edges), "node", "left"
    )
    return views_with_depth.select(*TABLE_KEY, "ddl", F.col("depth").alias("round"))


def _try_create_view(catalog: Catalog, view: Row) -> dict:
    def build_result(outcome: str, reason: str) -> dict:
        return {**view.asDict(), "outcome": outcome, "reason": reason}

    if view.ddl is None:
        return build_result(FAILED, "the source couldn't print its definition")
    try:
        dependencies = catalog.names_read(view.ddl)
        if missing := sorted(
            ".".join(name) for name in dependencies if not catalog.has_table(*name)
        ):
            return build_result(BLOCKED, f"it waits for {', '.join(missing)}")
        catalog.create_view(view.db_name, view.table_name, view.ddl, dependencies)
    except Exception as error:
        condition = (
            error.getCondition() if isinstance(error, AnalysisException) else None
        )
        return build_result(
            BLOCKED if condition == NOT_FOUND else FAILED, format_error(error)
        )
    return build_result(CREATED, status.SUCCESS)


def recreate_views(
    catalog: Catalog, definitions: DataFrame, concurrency: int = DEFAULT_CONCURRENCY
) -> DataFrame:
    """Create the views in ``definitions`` (``db_name``, ``table_name``, ``ddl``) where possible.

    Returns one ``outcome`` and ``reason`` per view: ``failed`` for missing, malformed or rejected
    DDL, ``blocked`` if a dependency is missing from ``catalog``, and ``created`` otherwise.
    Existing views are left unchanged, so a rerun only adds those that were previously blocked.
    """
    spark = catalog.spark
    try_create = functools.partial(_try_create_view, catalog)
    views = materialize(assign_creation_rounds(definitions))
    outcomes = []

    def create_views(batch: Iterable[Row]) -> DataFrame:
        return store_results(
            spark, try_create, batch, VIEW_OUTCOMES_SCHEMA, concurrency
        )

    sorted_views = views.filter(F.isnotnull("round")).orderBy("round").toLocalIterator()
    outcomes += [
        create_views(batch)
        for _, batch in itertools.groupby(sorted_views, attrgetter("round"))
    ]
    # A column reference can look like a view name, so a detected cycle may be a false positive.
    pending_views = views.filter(F.isnull("round"))
    while True:
        results = create_views(pending_views.toLocalIterator())
        created = results.filter(F.col("outcome") == CREATED)
        if created.isEmpty():
            return functools.reduce(DataFrame.union, outcomes, results)
        outcomes.append(created)
        pending_views = pending_views.join(created, TABLE_KEY, "left_anti")
