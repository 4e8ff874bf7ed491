"""Discover table partitions from a file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import TABLE_KEY
from lakeferry.functions.paths import (
    file_name,
    has_hidden_name,
    partition_value,
    path_relative_to,
    slash_count,
)
from lakeferry.operators.descriptions import get_table_locations, partition_columns
from lakeferry.operators.locations import (
    aggregate_files_by_folder,
    explode_path_prefixes,
)
from lakeferry.operators.skew import skew_safe_join


def _is_partition_folder(level: Column, column: Column) -> Column:
    return level.startswith(F.concat(column, F.lit("=")))


def _extract_partition_value(level: Column, column: Column) -> Column:
    return partition_value(F.substr(level, F.length(column) + 2))


def discover_partitions(describe_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return one row per partition folder that contains data files, with its values as strings.

    A folder qualifies if it has exactly one ``column=value`` level per partition column, in order.
    """
    ordered_names = F.sort_array(
        F.collect_list(F.struct("ordinal", "column_name"))
    ).column_name
    columns_df = partition_columns(describe_df, end_at_heading=False)
    partitioning_df = columns_df.groupBy(TABLE_KEY).agg(ordered_names.alias("columns"))
    tables_df = partitioning_df.join(
        get_table_locations(describe_df), TABLE_KEY
    ).withColumns(
        {
            "depth": F.size("columns"),
            "first": F.substring_index(F.get("columns", 0), "=", 1),
        }
    )
    path = F.col("file_path")
    is_data_file = ~path.endswith("/") & ~has_hidden_name(file_name(path))
    data_files_df = listing_df.filter(path.contains("=") & is_data_file)
    relative_path = F.substr(
        path_relative_to(F.col("folder"), F.col("location")), F.lit(2)
    )
    folders_df = (
        explode_path_prefixes(
            aggregate_files_by_folder(data_files_df), "folder", "location"
        )
        .withColumn("partition_path", relative_path)
        .filter(F.substring_index("partition_path", "/", 1).contains("="))
        .withColumn("depth", slash_count(F.col("partition_path")) + 1)
        .withColumn("first", F.substring_index("partition_path", "=", 1))
    )
    levels = F.split("partition_path", "/")
    return (
        skew_safe_join(folders_df, tables_df, ["location", "depth", "first"], "inner")
        .filter(F.array_min(F.zip_with(levels, "columns", _is_partition_folder)))
        .select(
            *TABLE_KEY,
            "partition_path",
            F.zip_with(levels, "columns", _extract_partition_value).alias(
                "partition_values"
            ),
            "file_count",
            "total_bytes",
        )
    )
