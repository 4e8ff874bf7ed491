"""Report entry points for the inventory in ``data_dir``. Defaults suit the sample inventory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.reports import catalog, failures, progress, storage
from lakeferry.sources.datasets import load, load_datasets

RUN_START = datetime(2024, 4, 1)
_LOG_DATASETS = ("tracking_log", "bootstrap_outcomes")
_REQUEST_AND_LOG_DATASETS = ("manifest_entries", "tracking_log")
_STORAGE_DATASETS = ("describe_rows", "warehouse_listing")


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each database's tables by type and copy route."""
    return catalog.summarize_catalog(load(spark, data_dir, "describe_rows"))


def requests_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manifest's entries and tables per database."""
    return catalog.count_requests_by_database(load(spark, data_dir, "manifest_entries"))


def irregular_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables whose names aren't plain letters, digits and underscores."""
    return catalog.find_irregular_names(load(spark, data_dir, "catalog_ddls"))


def migration_progress(
    spark: SparkSession, data_dir: str, start: datetime = RUN_START
) -> DataFrame:
    """Compare the number of tables migrated since the start time with the number requested."""
    return progress.migration_progress(
        *load_datasets(spark, data_dir, *_REQUEST_AND_LOG_DATASETS), start
    )


def status_by_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each database's tables by current status."""
    return progress.status_by_database(load(spark, data_dir, "tracking_log"))


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables in each status at the end of each day."""
    return progress.daily_status_backlog(load(spark, data_dir, "tracking_log"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and mean duration of each status transition."""
    return progress.status_transitions(load(spark, data_dir, "tracking_log"))


def bootstrap_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between each bootstrap outcome and the copy it used."""
    return progress.compute_bootstrap_delay(
        *load_datasets(spark, data_dir, *_LOG_DATASETS)
    )


def forecast_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days until each database's requested tables are all copied."""
    return progress.completion_forecast(
        *load_datasets(spark, data_dir, *_REQUEST_AND_LOG_DATASETS)
    )


def classify_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each table's failures by remedy."""
    return failures.classify_failures(load(spark, data_dir, "tracking_log"))


def stuck_tables(spark: SparkSession, data_dir: str, min_steps: int = 3) -> DataFrame:
    """List the tables whose latest attempts all failed."""
    return failures.stuck_tables(load(spark, data_dir, "tracking_log"), min_steps)


def unmatched_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bootstrap outcomes with no matching table in the tracking log."""
    return failures.find_unmatched_outcomes(
        *load_datasets(spark, data_dir, *_LOG_DATASETS)
    )


def frequent_failure_messages(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find the most frequent error messages."""
    return failures.frequent_failure_messages(
        *load_datasets(spark, data_dir, *_LOG_DATASETS), min_percent
    )


def cluster_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group free-text errors into causes, with a typical message for each."""
    return failures.cluster_failure_causes(
        *load_datasets(spark, data_dir, *_LOG_DATASETS)
    )


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and sizes for every folder in the source storage."""
    return storage.folder_sizes(load(spark, data_dir, "warehouse_listing"))


def table_storage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's data size, small file count and storage overhead."""
    return storage.table_storage_sizes(
        *load_datasets(spark, data_dir, *_STORAGE_DATASETS)
    )


def orphan_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders outside every table location."""
    return storage.orphan_folders(*load_datasets(spark, data_dir, *_STORAGE_DATASETS))


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size percentiles for each source storage root."""
    return storage.estimate_file_size_quantiles(
        load(spark, data_dir, "warehouse_listing")
    )
