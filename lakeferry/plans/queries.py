"""Planning queries over the inventory in ``data_dir``. Defaults suit the sample inventory."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.names import qualified_table_name
from lakeferry.plans import cutover, near_copies, next_runs, risk, views
from lakeferry.scratch import checkpoint, new_scratch_path
from lakeferry.sources.datasets import load, load_datasets
from lakeferry.sources.manifest import write_manifest

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 4, 1)
_REQUEST_DATASETS = ("manifest_entries", "describe_rows")
_LOG_AND_STORAGE_DATASETS = ("tracking_log", "describe_rows", "warehouse_listing")


def retry_manifest(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the entries that aren't copied yet as the manifest for the next run."""
    entries, log = load_datasets(spark, data_dir, "manifest_entries", "tracking_log")
    retry_entries = checkpoint(next_runs.get_retry_entries(entries, log))
    output = output or new_scratch_path(spark, "retry-manifest")
    write_manifest(retry_entries, output)
    logger.info("wrote the next manifest to %s", output)
    return retry_entries


def balance_copy_waves(
    spark: SparkSession, data_dir: str, waves: int = 16, output: str = ""
) -> DataFrame:
    """Write one manifest per wave, roughly balancing total bytes across waves."""
    plan = next_runs.assign_copy_waves(
        *load_datasets(spark, data_dir, *_REQUEST_DATASETS, "warehouse_listing"), waves
    )
    output = output or new_scratch_path(spark, "waves")
    write_manifest(
        plan.withColumn("full_name", qualified_table_name()), output, one_per="wave"
    )
    logger.info("wrote a manifest per wave to %s", output)
    return plan


def stale_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose source files changed after their latest copy."""
    return cutover.stale_copies(
        *load_datasets(spark, data_dir, *_LOG_AND_STORAGE_DATASETS)
    )


def overwritten_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged copies that were overwritten by a later copy of another table."""
    return cutover.overwritten_copies(load(spark, data_dir, "tracking_log"))


def source_cleanup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source locations that are no longer needed. Nothing is deleted."""
    return cutover.source_cleanup_list(
        *load_datasets(spark, data_dir, *_LOG_AND_STORAGE_DATASETS)
    )


def view_creation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a topological order so each view can be recreated after its upstream views."""
    return views.view_creation_order(load(spark, data_dir, "catalog_ddls"))


def blocked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each view's base tables have all been bootstrapped."""
    inputs = load_datasets(
        spark, data_dir, "catalog_ddls", "tracking_log", "bootstrap_outcomes"
    )
    return views.blocked_views(*inputs)


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tables and views that must be cut over together."""
    return views.migration_groups(load(spark, data_dir, "catalog_ddls"))


def similar_table_schemas(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of tables with nearly identical column names."""
    return near_copies.find_similar_tables(
        load(spark, data_dir, "describe_rows"), threshold
    )


def predict_copy_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score the risk that a table's first copy fails, training on attempts before ``cutoff``."""
    return risk.predict_failure_risks(
        *load_datasets(spark, data_dir, *_LOG_AND_STORAGE_DATASETS), cutoff
    )
