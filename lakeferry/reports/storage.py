"""Reports on the data volume to migrate, by folder, table and storage root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import TABLE_KEY
from lakeferry.functions.paths import (
    file_name,
    has_hidden_name,
    parent_folder,
    path_relative_to,
    storage_root,
)
from lakeferry.operators.descriptions import get_table_locations
from lakeferry.operators.locations import (
    aggregate_files_by_folder,
    explode_path_prefixes,
    with_innermost_location,
    join_enclosing_locations,
)
from lakeferry.operators.skew import skew_safe_join

SMALL_FILE_BYTES = 1 << 20
PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 10_000


def folder_sizes(listing: DataFrame) -> DataFrame:
    """Compute recursive file counts and sizes for every folder.

    Files are pre-aggregated by parent folder, so only those totals are rolled up to ancestors.
    """
    is_direct_parent = F.col("folder") == F.col("folder_path")
    return (
        explode_path_prefixes(
            aggregate_files_by_folder(listing), "folder", "folder_path"
        )
        .filter(~F.right("folder_path", F.lit(1)).isin("", ":", "/"))
        .groupBy("folder_path")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.sum("total_bytes").alias("total_bytes"),
            F.sum(F.when(is_direct_parent, F.col("file_count")).otherwise(0)).alias(
                "direct_files"
            ),
            F.max("last_modified_at").alias("last_modified_at"),
        )
    )


def table_storage_sizes(describe_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute each table's data file count and size, small file count and hidden file overhead.

    Each file is attributed to the tables at its innermost enclosing location.
    """
    path = F.col("file_path")
    folders = listing.groupBy(
        parent_folder(path).alias("folder"),
        has_hidden_name(file_name(path)).alias("hidden"),
    ).agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES).alias("small"),
        F.max("modified_at").alias("modified_at"),
    )
    is_overhead = F.col("hidden") | has_hidden_name(
        path_relative_to(F.col("folder"), F.col("location"))
    )
    is_data = F.col("is_data")
    metrics = {
        "data_files": F.when(is_data, F.col("files")),
        "data_bytes": F.when(is_data, F.col("bytes")),
        "small_files": F.when(is_data, F.col("small")),
        "overhead_bytes": F.when(~is_data, F.col("bytes")),
    }
    tables = get_table_locations(describe_rows)
    totals = (
        with_innermost_location(folders, tables)
        .withColumn("is_data", ~is_overhead)
        .groupBy("location")
        .agg(
            *(F.sum(value).alias(name) for name, value in metrics.items()),
            F.max(F.when(is_data, F.col("modified_at"))).alias("last_modified_at"),
        )
    )
    sizes = skew_safe_join(tables, totals, ["location"]).fillna(0, list(metrics))
    return sizes.select(*TABLE_KEY, *metrics, "last_modified_at")


def orphan_folders(describe_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Return folders outside every table location, whose files would not be migrated."""
    folders = aggregate_files_by_folder(listing)
    table_folders = join_enclosing_locations(
        folders.select("folder"), get_table_locations(describe_rows)
    )
    return (
        folders.join(table_folders, "folder", "left_anti")
        .groupBy(F.coalesce("folder", F.lit("")).alias("folder_path"))
        .agg(
            F.sum("file_count").alias("file_count"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("last_modified_at").alias("last_modified_at"),
        )
    )


def estimate_file_size_quantiles(listing: DataFrame) -> DataFrame:
    """Compute exact totals and sketch-based approximate file size percentiles per storage root."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = F.percentile_approx("size_bytes", probabilities, PERCENTILE_ACCURACY)
    return listing.groupBy(storage_root(F.col("file_path")).alias("storage_root")).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        *(
            quantiles[index].alias(f"p{percent}_bytes")
            for index, percent in enumerate(PERCENTILES)
        ),
    )
