"""CLI command handlers. Each handler returns whether all of its items succeeded."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions import status
from lakeferry.jobs import queries as job_queries
from lakeferry.jobs import trees
from lakeferry.jobs.bootstrap import bootstrap_tables
from lakeferry.jobs.clone import FAILED, clone_tables
from lakeferry.jobs.dumps import rewrite_dump_tree
from lakeferry.jobs.inventory import write_inventory
from lakeferry.jobs.migrate import CopyRules, migrate_tables, read_copy
from lakeferry.jobs.restore import restore_tables
from lakeferry.jobs.views import recreate_views
from lakeferry.jobs.workspace import WorkspaceMove, migrate_workspace
from lakeferry.operators import queries as operator_queries
from lakeferry.operators.manifest import get_requested_tables
from lakeferry.operators.table_checks import find_copy_mismatch
from lakeferry.operators.table_copy import refresh_partitions
from lakeferry.operators.trees import WORKSPACE_ROOTS
from lakeferry.plans import queries as plan_queries
from lakeferry.reports import queries as report_queries
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.datasets import load
from lakeferry.sources.manifest import read_manifest
from lakeferry.sources.mounts import Mounts
from lakeferry.sources.tables import StoredTable
from lakeferry.sources.tracking_log import TrackingLog
from lakeferry.streaming import copies, log
from lakeferry.streaming.run import await_all, read_log_stream, read_table_stream


def inventory_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries that run on an inventory folder, keyed by name."""
    return {
        name: function
        for module in (operator_queries, plan_queries, report_queries, job_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def _build_mounts(args: Namespace, root: str | None = None) -> Mounts:
    return Mounts(dict(args.mount), root, dict(args.mount_point))


def _catalog(spark: SparkSession, args: Namespace) -> Catalog:
    return Catalog(spark, _build_mounts(args, args.storage_root), args.database_prefix)


def _get_log_args(args: Namespace) -> tuple[str, str, str]:
    return args.log_database, args.log_table, args.log_location


def _resolve_table_and_target(
    spark: SparkSession, args: Namespace
) -> tuple[StoredTable, str]:
    catalog = _catalog(spark, args)
    source = catalog.stored_table(*args.table, catalog.describe(*args.table))
    return source, catalog.mounts.resolve(args.location)


def _print_outcome_counts(df: DataFrame, column: str, failure_value: str) -> bool:
    """Print row counts by ``column`` and return True if no row has ``failure_value``."""
    counts = dict(df.groupBy(column).count().collect())
    summary = ", ".join(f"{count} {value}" for value, count in sorted(counts.items()))
    print(summary or "nothing to do")
    if failure_value in counts:
        df.filter(df[column] == failure_value).drop("ddl").show(
            truncate=120, vertical=True
        )
    return failure_value not in counts


def _report_file_outcomes(report: DataFrame, args: Namespace) -> bool:
    if args.report:
        report.write.parquet(args.report)
    return _print_outcome_counts(report, "outcome", trees.FAILED)


def migrate(spark: SparkSession, args: Namespace) -> bool:
    """Copy the tables of a manifest to their new locations and log each outcome."""
    summary = migrate_tables(
        _catalog(spark, args),
        args.manifest,
        *_get_log_args(args),
        args.concurrency,
        rules=CopyRules(
            overwrite=not args.no_overwrite, rewrite=args.rewrite, verify=args.verify
        ),
        resume=not args.again,
    )
    print(summary)
    return summary.migrated == summary.handled


def bootstrap(spark: SparkSession, args: Namespace) -> bool:
    """Recreate the copied tables at the destination from the log."""
    catalog = _catalog(spark, args)
    records = bootstrap_tables(
        catalog, *_get_log_args(args), args.concurrency, args.exclude
    )
    return _print_outcome_counts(
        records, "status", status.NAMES[status.BOOTSTRAP_FAILED]
    )


def views(spark: SparkSession, args: Namespace) -> bool:
    """Recreate at the destination the views of an inventory whose tables have arrived."""
    definitions = load(spark, args.data_dir, "catalog_ddls")
    outcomes = recreate_views(_catalog(spark, args), definitions, args.concurrency)
    return _print_outcome_counts(outcomes, "outcome", FAILED)


def restore(spark: SparkSession, args: Namespace) -> bool:
    """Create the external tables that a tree of rewritten dumps defines."""
    outcomes = restore_tables(_catalog(spark, args), args.dumps, args.concurrency)
    return _print_outcome_counts(outcomes, "outcome", FAILED)


def clone(spark: SparkSession, args: Namespace) -> bool:
    """Create or replace a registered replica of each table of a manifest."""
    catalog = _catalog(spark, args)
    tables = get_requested_tables(read_manifest(spark, args.manifest))
    outcomes = clone_tables(
        catalog, tables, args.database, args.location, args.concurrency
    )
    return _print_outcome_counts(outcomes, "method", FAILED)


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Copy again the partitions of one table that have changed since its copy."""
    outcomes = refresh_partitions(
        *_resolve_table_and_target(spark, args), F.expr(args.changed)
    )
    return _print_outcome_counts(outcomes, "outcome", trees.FAILED)


def verify(spark: SparkSession, args: Namespace) -> bool:
    """Compare one table with its copy, row by row."""
    catalog = _catalog(spark, args)
    target_df = read_copy(catalog, *args.table, args.location)
    mismatch = find_copy_mismatch(catalog.table(*args.table), target_df)
    print(mismatch or "the copy is true")
    return mismatch is None


def export_files(spark: SparkSession, args: Namespace) -> bool:
    """Copy a workspace's folder trees to the staging place."""
    roots = args.root or WORKSPACE_ROOTS
    report = trees.export_trees(
        spark, args.source, args.target, roots, args.tasks, _build_mounts(args)
    )
    return _report_file_outcomes(report, args)


def import_files(spark: SparkSession, args: Namespace) -> bool:
    """Copy the staged folder trees to their paths at the destination."""
    roots = args.root or WORKSPACE_ROOTS
    report = trees.import_trees(
        spark, args.source, args.target, roots, args.tasks, _build_mounts(args)
    )
    return _report_file_outcomes(report, args)


def rewrite_dumps(spark: SparkSession, args: Namespace) -> bool:
    """Copy a tree of dumped definitions, replacing their location prefix."""
    rewrite_args = args.source, args.target, args.find, args.replacement
    return _report_file_outcomes(
        rewrite_dump_tree(spark, *rewrite_args, mounts=_build_mounts(args)), args
    )


def workspace(spark: SparkSession, args: Namespace) -> bool:
    """Move tables, folders and dumps in one run, as a JSON file describes."""
    config = WorkspaceMove(**json.loads(Path(args.move).read_text()))
    source = _catalog(spark, args)
    destination = Catalog(spark, source.mounts, args.destination_prefix)
    result = migrate_workspace(source, destination, config, args.concurrency)
    result.show(truncate=False)
    return result.filter("failure_count > 0").isEmpty()


def follow_table(spark: SparkSession, args: Namespace) -> bool:
    """Keep a Parquet copy of one table to which rows are still appended."""
    source, target = _resolve_table_and_target(spark, args)
    stream_df = read_table_stream(source)
    partition_columns = source.layout.partition_columns
    copies.start_table_copy_stream(
        stream_df, target, partition_columns, args.progress, args.interval
    ).awaitTermination()
    return True


def follow_files(spark: SparkSession, args: Namespace) -> bool:
    """Copy new files to the staging place as they appear, ahead of the last export."""
    folders = (args.source, args.target, args.progress)
    roots = args.root or WORKSPACE_ROOTS
    copies.run_file_copy_stream(
        spark, *folders, roots, args.interval, _build_mounts(args)
    )
    return True


def follow_log(spark: SparkSession, args: Namespace) -> bool:
    """Keep each table's state and the hourly progress stored while the log grows."""
    records = read_log_stream(TrackingLog(_catalog(spark, args), *_get_log_args(args)))
    stream_factories = {
        "table_state": log.follow_table_state,
        "hourly": log.follow_hourly_progress,
    }
    streams = [
        start_stream(
            records, f"{args.output}/{name}", f"{args.progress}/{name}", args.interval
        )
        for name, start_stream in stream_factories.items()
    ]
    await_all(streams)
    log.open_hourly_progress(spark, f"{args.output}/hourly").read().sort(
        F.desc("hour_start")
    ).show()
    return True


def inventory(spark: SparkSession, args: Namespace) -> bool:
    """Take stock of the catalog, storage, manifest and log for the queries to read."""
    catalog = _catalog(spark, args)
    dataset_names = write_inventory(
        catalog,
        args.data_dir,
        args.database,
        args.storage,
        args.manifest,
        TrackingLog(catalog, *_get_log_args(args)) if args.log_location else None,
        args.concurrency,
        workspace_folder=args.files,
        staging_folder=args.staging,
        dump_folder=args.dumps,
    )
    print(f"wrote {', '.join(dataset_names)} to {args.data_dir}")
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a plan, check or report on an inventory."""
    query_fn = inventory_queries()[args.name]
    parameters = list(inspect.signature(query_fn).parameters.values())[2:]
    param_types = {parameter.name: type(parameter.default) for parameter in parameters}
    query_kwargs = {}
    for name, raw_value in args.set:
        if name not in param_types:
            raise ValueError(
                f"{args.name} takes {', '.join(param_types) or 'no setting'}, not {name}"
            )
        parse = (
            datetime.fromisoformat
            if param_types[name] is datetime
            else param_types[name]
        )
        query_kwargs[name] = parse(raw_value)
    result = query_fn(spark, args.data_dir, **query_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)
    return True
