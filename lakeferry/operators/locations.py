"""Resolve containment between folders and table locations.

A ``startswith`` condition would force a nested-loop join. Exploding each path into its few
prefixes allows an equi-join whose size is the number of paths times their depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.paths import byte_prefix, parent_folder, slash_count
from lakeferry.operators.skew import skew_safe_join


def explode_path_prefixes(df: DataFrame, path_col: str, output_col: str) -> DataFrame:
    """Emit one row per slash-delimited prefix of ``path_col``, including the full path."""
    segment_count = slash_count(F.col(path_col)) + 1
    return (
        df.withColumn("names_kept", F.explode(F.sequence(F.lit(1), segment_count)))
        .withColumn(
            output_col, F.expr(f"substring_index(`{path_col}`, '/', names_kept)")
        )
        .drop("names_kept")
    )


def aggregate_files_by_folder(listing_df: DataFrame) -> DataFrame:
    """Aggregate file statistics by parent ``folder``, which is null for paths without a slash."""
    return listing_df.groupBy(parent_folder(F.col("file_path")).alias("folder")).agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )


def join_enclosing_locations(folders_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Join each row of ``folders_df`` to every table ``location`` that contains its ``folder``."""
    locations_df = tables_df.select("location").distinct()
    return skew_safe_join(
        explode_path_prefixes(folders_df, "folder", "location"),
        locations_df,
        ["location"],
        "inner",
    )


def with_innermost_location(folders_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return distinct rows of ``folders_df`` with their innermost enclosing table ``location``."""
    return (
        join_enclosing_locations(folders_df, tables_df)
        .groupBy(folders_df.columns)
        .agg(F.max(F.octet_length("location")).alias("longest"))
        .withColumn("location", byte_prefix(F.col("folder"), F.col("longest")))
        .drop("longest")
    )


def count_location_overlaps(locations_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Count the rows of ``other_df`` that overlap each ``location`` in ``locations_df``.

    Counts are split into ``equal`` (same path), ``inside`` (descendants) and ``around``
    (ancestors). Locations with no overlap are omitted.
    """
    is_full_path = F.col("folder") == F.col("location")
    prefix_counts_df = (
        explode_path_prefixes(other_df.select("location"), "location", "folder")
        .groupBy("folder")
        .agg(
            F.count_if(is_full_path).alias("at"),
            F.count_if(~is_full_path).alias("beneath"),
        )
    )
    prefixes_df = explode_path_prefixes(
        locations_df.select("location").distinct(), "location", "folder"
    )
    return (
        skew_safe_join(prefixes_df, prefix_counts_df, ["folder"], "inner")
        .filter(is_full_path | (F.col("at") > 0))
        .groupBy("location")
        .agg(
            F.sum(F.when(is_full_path, F.col("at")).otherwise(0)).alias("equal"),
            F.sum(F.when(is_full_path, F.col("beneath")).otherwise(0)).alias("inside"),
            F.sum(F.when(~is_full_path, F.col("at")).otherwise(0)).alias("around"),
        )
    )
