"""Migrate a whole workspace: export tables, files and DDL dumps, then import tables and files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.functions import status
from lakeferry.jobs.audit import arrival_totals, copy_totals
from lakeferry.jobs.bootstrap import bootstrap_tables
from lakeferry.jobs.dumps import rewrite_dump_tree
from lakeferry.jobs.migrate import migrate_tables
from lakeferry.jobs.pool import DEFAULT_CONCURRENCY, run_concurrently
from lakeferry.jobs.trees import EXTRA, FAILED, export_trees, import_trees
from lakeferry.operators.dumps import NEW_LOCATION, OLD_LOCATION, REWRITTEN
from lakeferry.operators.history import get_latest_records
from lakeferry.operators.trees import WORKSPACE_ROOTS
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.datasets import create_local_df
from lakeferry.sources.tracking_log import TrackingLog

STAGE_TOTALS_SCHEMA = (
    "stage string, item_count bigint, volume bigint, failure_count bigint"
)


@dataclass(frozen=True)
class WorkspaceMove:
    """Input and output locations and options for a workspace migration."""

    manifest_path: str
    log_database: str
    log_table: str
    log_location: str
    source_folder: str
    staging_folder: str
    destination_folder: str
    dump_folder: str
    rewritten_dump_folder: str
    roots: Sequence[str] = WORKSPACE_ROOTS
    find: str = OLD_LOCATION
    replacement: str = NEW_LOCATION
    exclusions: str = ""


def _count_tables_and_rows(totals: DataFrame) -> Row:
    return totals.agg(
        F.count("row_count"), F.coalesce(F.sum("row_count"), F.lit(0))
    ).first()


def _aggregate_file_totals(
    report: DataFrame, condition: Column, volume_col: str
) -> Row:
    return report.agg(
        F.count_if(condition),
        F.coalesce(F.sum(F.when(condition, F.col(volume_col))), F.lit(0)),
        F.count_if(F.col("outcome") == FAILED),
    ).first()


def migrate_workspace(
    source: Catalog,
    destination: Catalog,
    config: WorkspaceMove,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Run all five stages and return the item count, volume and failure count of each.

    Depending on the stage, items and volume are tables and rows, files and bytes, or dumps and
    replacements. Destination stages read only the persisted log, the table copies and the staging
    area. Every stage resumes after an interruption, so reruns are idempotent.
    """
    spark = source.spark
    log_args = config.log_database, config.log_table, config.log_location
    is_synced_file = ~F.col("is_folder") & ~F.col("outcome").isin(EXTRA, FAILED)

    def export_tables() -> Sequence[int]:
        summary = migrate_tables(source, config.manifest_path, *log_args, concurrency)
        copies = (
            TrackingLog(source, *log_args)
            .records()
            .filter(status.has_status_code(*status.COPIED_CODES))
        )
        totals = copy_totals(
            source, get_latest_records(copies), concurrency=concurrency
        )
        return *_count_tables_and_rows(totals), summary.handled - summary.migrated

    def export_files() -> Sequence[int]:
        folders = config.source_folder, config.staging_folder
        report = export_trees(
            spark, *folders, config.roots, mounts=source.mounts.for_files()
        )
        return _aggregate_file_totals(report, is_synced_file, "size_bytes")

    def rewrite_dumps() -> Sequence[int]:
        rewrite_args = (
            config.dump_folder,
            config.rewritten_dump_folder,
            config.find,
            config.replacement,
        )
        report = rewrite_dump_tree(
            spark, *rewrite_args, mounts=source.mounts.for_files()
        )
        return _aggregate_file_totals(
            report, F.col("outcome") == REWRITTEN, "replacements"
        )

    def import_tables() -> Sequence[int]:
        records = bootstrap_tables(
            destination, *log_args, concurrency, config.exclusions
        )
        totals = arrival_totals(destination, records, concurrency=concurrency)
        failure_count = records.filter(
            status.has_status_code(status.BOOTSTRAP_FAILED)
        ).count()
        return *_count_tables_and_rows(totals), failure_count

    def import_files() -> Sequence[int]:
        folders = config.staging_folder, config.destination_folder
        report = import_trees(
            spark, *folders, config.roots, mounts=destination.mounts.for_files()
        )
        return _aggregate_file_totals(report, is_synced_file, "size_bytes")

    source_stages = {
        "migrate_tables": export_tables,
        "export_file_trees": export_files,
        "rewrite_ddl_dumps": rewrite_dumps,
    }
    destination_stages = {
        "bootstrap_tables": import_tables,
        "import_file_trees": import_files,
    }
    rows = []
    for stages in (source_stages, destination_stages):
        for stage, totals in zip(stages, run_concurrently(spark, *stages.values())):
            rows.append(
                dict(zip(schemas.column_names(STAGE_TOTALS_SCHEMA), (stage, *totals)))
            )
    return create_local_df(spark, rows, STAGE_TOTALS_SCHEMA)
