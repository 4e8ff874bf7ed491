"""Reports on the size and composition of the source catalog and the migration manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import TABLE_KEY, is_identifier, quoted
from lakeferry.functions.paths import MOUNT_FOLDER, WORKSPACE_SCHEME
from lakeferry.operators.descriptions import catalog_tables
from lakeferry.operators.manifest import parse_entries


def summarize_catalog(describe_rows: DataFrame) -> DataFrame:
    """Count total, partitioned and DBFS root tables by database, table type and route."""
    location = F.col("source_location")
    is_mounted = location.startswith(WORKSPACE_SCHEME + MOUNT_FOLDER)
    in_dbfs_root = location.startswith(f"{WORKSPACE_SCHEME}/") & ~is_mounted
    return (
        catalog_tables(describe_rows)
        .groupBy("db_name", "table_type", "route")
        .agg(
            F.count("*").alias("table_count"),
            F.count_if("is_partitioned").alias("partitioned_count"),
            F.count_if(in_dbfs_root).alias("root_storage_count"),
        )
    )


def count_requests_by_database(entries: DataFrame) -> DataFrame:
    """Count entries, distinct tables and missing targets per database (null if unspecified)."""
    return (
        parse_entries(entries)
        .groupBy("db_name")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("table_name").alias("table_count"),
            F.count_if(F.isnull("target")).alias("without_target"),
        )
    )


def find_irregular_names(tables: DataFrame) -> DataFrame:
    """Return tables whose names aren't plain identifiers, which some target catalogs reject."""
    database, table = map(F.col, TABLE_KEY)
    return tables.filter(~(is_identifier(database) & is_identifier(table))).select(
        *TABLE_KEY,
        F.concat_ws(".", quoted(database), quoted(table)).alias("quoted_name"),
    )
