"""Compare file trees and find duplicate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.paths import is_under_folders, rebase_path

# Workspace folders migrated by default, and their destination folder in the staging bucket.
WORKSPACE_ROOTS = ("/apps", "/apps-dev", "/dbfs/FileStore", "/FileStore")
STAGING_FOLDER = "/dbfs_migration"


def filter_files_under_roots(df: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Return the files under any of ``roots``, excluding folders."""
    return df.filter(~F.col("is_folder") & is_under_folders(F.col("file_path"), roots))


def _compute_digests(files_df: DataFrame) -> DataFrame:
    """Compute each file's size and SHA-256 map-side, so file contents are never shuffled."""
    content = F.coalesce("body", F.lit(b""))
    return files_df.select(
        "file_path",
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        F.sha2(content, 256).alias("sha256"),
    )


def find_staging_differences(
    source_df: DataFrame, staged_df: DataFrame, roots: Sequence[str] = WORKSPACE_ROOTS
) -> DataFrame:
    """Find files that are ``missing`` or ``extra`` in staging, or differ in size or content."""
    source_digests_df = _compute_digests(
        filter_files_under_roots(source_df, roots)
    ).toDF("file_path", "source_bytes", "source_hash")
    staged_digests_df = (
        _compute_digests(
            filter_files_under_roots(
                staged_df, [STAGING_FOLDER + root for root in roots]
            )
        )
        .withColumn("file_path", rebase_path(F.col("file_path"), STAGING_FOLDER, ""))
        .toDF("file_path", "staged_bytes", "staged_hash")
    )
    finding = (
        F.when(F.isnull("staged_bytes"), "missing")
        .when(F.isnull("source_bytes"), "extra")
        .when(F.col("source_bytes") != F.col("staged_bytes"), "size_differs")
        .otherwise("content_differs")
    )
    return (
        source_digests_df.join(staged_digests_df, "file_path", "full")
        .filter(~F.col("source_hash").eqNullSafe(F.col("staged_hash")))
        .select("file_path", finding.alias("finding"), "source_bytes", "staged_bytes")
    )


def find_duplicate_contents(
    source_df: DataFrame, roots: Sequence[str] = WORKSPACE_ROOTS
) -> DataFrame:
    """Return one row per group of identical non-empty files, with its redundant bytes."""
    return (
        _compute_digests(filter_files_under_roots(source_df, roots))
        .filter(F.col("size_bytes") > 0)
        .groupBy("sha256", "size_bytes")
        .agg(F.count("*").alias("file_count"), F.min("file_path").alias("first_path"))
        .filter(F.col("file_count") > 1)
        .withColumn("spare_bytes", F.col("size_bytes") * (F.col("file_count") - 1))
    )


def join_listings(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Full outer join two listings on path, flagging which sides have it and if sizes match."""
    source_entries_df, target_entries_df = (
        listing_df.select(
            "file_path", F.struct("is_folder", "size_bytes", "error").alias(side)
        )
        for listing_df, side in ((source_df, "source"), (target_df, "target"))
    )
    return source_entries_df.join(target_entries_df, "file_path", "full").select(
        "file_path",
        F.coalesce("source.is_folder", "target.is_folder").alias("is_folder"),
        F.coalesce("source", "target").size_bytes.alias("size_bytes"),
        F.col("source").isNotNull().alias("in_source"),
        F.col("target").isNotNull().alias("in_target"),
        (F.col("source.is_folder") & F.col("target.is_folder")).alias("both_folders"),
        (F.col("source.size_bytes") == F.col("target.size_bytes")).alias("same_size"),
        F.coalesce("source.error", "target.error").alias("error"),
    )
