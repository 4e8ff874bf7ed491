"""Run the operators on the inventory in ``data_dir``. Defaults match the sample inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.names import TABLE_KEY
from lakeferry.operators import (
    descriptions,
    dumps,
    history,
    manifest,
    partitions,
    scripts,
    table_checks,
    trees,
)
from lakeferry.operators.table_copy import copy_table
from lakeferry.scratch import new_scratch_path
from lakeferry.sources.datasets import dataset_path, load, load_datasets
from lakeferry.sources.tables import read_table

EXCLUSIONS = "staging.accounts, ops.run_history ,gone.nothing"
PROFILED_COLUMNS = (
    "row_id",
    "account_id",
    "branch_code",
    "booked_on",
    "amount",
    "note",
)
AUDITED_COLUMNS = ("row_id", "loaded_at", "amount", "note")


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag manifest entries with a malformed name, missing target, or duplicate table or target."""
    return manifest.validate_manifest(load(spark, data_dir, "manifest_entries"))


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog tables missing from the manifest, and requested tables that don't exist."""
    entries_df, definitions_df = load_datasets(
        spark, data_dir, "manifest_entries", "catalog_ddls"
    )
    return manifest.find_coverage_gaps(entries_df, definitions_df)


def table_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every table's type, provider, location, copy route and number of columns."""
    return descriptions.table_details(load(spark, data_dir, "describe_rows"))


def table_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table's partition columns in order."""
    return descriptions.partition_columns(load(spark, data_dir, "describe_rows"))


def discover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover every partitioned table's partitions from its file paths."""
    describe_df, listing_df = load_datasets(
        spark, data_dir, "describe_rows", "warehouse_listing"
    )
    return partitions.discover_partitions(describe_df, listing_df)


def build_destination_ddls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DDL script that recreates each requested table at its target location."""
    entries_df, definitions_df = load_datasets(
        spark, data_dir, "manifest_entries", "catalog_ddls"
    )
    return scripts.build_destination_scripts(entries_df, definitions_df)


def split_ddl_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every logged script into its statements."""
    return scripts.explode_script_statements(load(spark, data_dir, "tracking_log"))


def audit_logged_ddls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged scripts whose table name or location doesn't match their log record."""
    return scripts.find_mismatched_scripts(load(spark, data_dir, "tracking_log"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns added or dropped at the source since a table's script was logged."""
    return scripts.schema_drift(
        *load_datasets(spark, data_dir, "tracking_log", "describe_rows")
    )


def dump_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that the dump files define, and whether they still exist."""
    return dumps.summarize_dumped_tables(
        *load_datasets(spark, data_dir, "ddl_dumps", "catalog_ddls")
    )


def dump_location_report(
    spark: SparkSession, data_dir: str, find: str = dumps.OLD_LOCATION
) -> DataFrame:
    """Show which storage the dumps reference, and how many clauses a rewrite would affect."""
    return dumps.summarize_dumped_locations(load(spark, data_dir, "ddl_dumps"), find)


def latest_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each table's latest log record alongside its first attempt."""
    return history.get_table_states(load(spark, data_dir, "tracking_log"))


def bootstrap_worklist(
    spark: SparkSession, data_dir: str, exclusions: str = EXCLUSIONS
) -> DataFrame:
    """Select the script that a bootstrap would run for each table."""
    return history.bootstrap_worklist(load(spark, data_dir, "tracking_log"), exclusions)


def bootstrap_worklist_broad(
    spark: SparkSession, data_dir: str, exclusions: str = EXCLUSIONS
) -> DataFrame:
    """Select each table's earliest script, matching exclusions on database or table name alone."""
    return history.build_broad_bootstrap_worklist(
        load(spark, data_dir, "tracking_log"), exclusions
    )


def verify_file_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that are missing, extra or different in the staging area."""
    return trees.find_staging_differences(
        *load_datasets(spark, data_dir, "source_files", "staged_files")
    )


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with identical content in the folders to be migrated."""
    return trees.find_duplicate_contents(load(spark, data_dir, "source_files"))


def copy_parquet_table(
    spark: SparkSession, data_dir: str, table: str = "live_rows"
) -> DataFrame:
    """Copy a Parquet table to a scratch folder and return the rows read from the copy."""
    source = read_table(spark, dataset_path(data_dir, table))
    target = new_scratch_path(spark, table)
    return read_table(
        spark, target, copy_table(source, target), source.rows.schema
    ).rows


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each table's rows, to verify a copy without direct access to its source."""
    return table_checks.compute_fingerprints(
        load(spark, data_dir, "live_rows"), TABLE_KEY
    )


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls and estimate distinct values, per table and column."""
    df = load(spark, data_dir, "live_rows")
    return table_checks.profile_columns(df, TABLE_KEY, PROFILED_COLUMNS)


def sample_rows_for_audit(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a deterministic uniform sample from each table for spot checks of its copy."""
    df = load(spark, data_dir, "live_rows").select(*TABLE_KEY, *AUDITED_COLUMNS)
    return table_checks.sample_rows(df, TABLE_KEY, size, seed)
