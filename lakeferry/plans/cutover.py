"""Cutover checks: find stale or overwritten copies and source locations eligible for cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import status
from lakeferry.functions.names import (
    TABLE_KEY,
    qualified_table_name,
    lowercase_table_key,
)
from lakeferry.functions.paths import (
    file_name,
    has_hidden_name,
    parent_folder,
    path_relative_to,
    strip_trailing_slashes,
)
from lakeferry.operators.descriptions import get_table_locations
from lakeferry.operators.history import (
    RECORD_ORDER,
    deduplicate_by_table,
    join_log_summary,
)
from lakeferry.operators.locations import (
    aggregate_files_by_folder,
    count_location_overlaps,
    explode_path_prefixes,
    with_innermost_location,
)
from lakeferry.operators.skew import skew_safe_join, with_running_aggregates
from lakeferry.scratch import materialize


def _changes(
    listing: DataFrame, tables: DataFrame, copied_tables: DataFrame
) -> DataFrame:
    """Aggregate data files modified after a copy, by ``location`` and timestamp ``at``.

    Files newer than every copy of their location are clamped to one timestamp, so a location with
    a single table yields one row regardless of its file count.
    """
    path = F.col("file_path")
    modified_at = F.col("modified_at")
    files = listing.filter(~has_hidden_name(file_name(path))).withColumn(
        "folder", parent_folder(path)
    )
    data_folders = with_innermost_location(
        files.select("folder").distinct(), tables
    ).filter(~has_hidden_name(path_relative_to(F.col("folder"), F.col("location"))))
    copy_ranges = copied_tables.groupBy("location").agg(
        F.min("at").alias("first_copy"), F.max("at").alias("last_copy")
    )
    after_all_copies = F.col("last_copy") + F.expr("INTERVAL 1 MICROSECOND")
    return (
        skew_safe_join(
            files,
            skew_safe_join(data_folders, copy_ranges, ["location"], "inner"),
            ["folder"],
            "inner",
        )
        .filter(modified_at > F.col("first_copy"))
        .groupBy("location", F.least(modified_at, after_all_copies).alias("at"))
        .agg(
            F.count("*").alias("newer_files"),
            F.sum("size_bytes").alias("newer_bytes"),
            F.max(modified_at).alias("last_modified_at"),
        )
    )


def stale_copies(
    log: DataFrame, describe_rows: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return tables with data files modified after their latest copy.

    Copies and file changes are unioned into one timeline per location. This avoids a many-to-many
    join between tables and files when several tables share a location.
    """
    copies = log.filter(status.has_status_code(status.MIGRATED))
    latest_copies = copies.groupBy(*lowercase_table_key()).agg(
        F.max("logged_at").alias("at")
    )
    tables = materialize(
        join_log_summary(get_table_locations(describe_rows), latest_copies, "left")
    )
    copied_tables = tables.filter(F.col("at").isNotNull()).withColumn(
        "is_copy", F.lit(True)
    )
    recent_files = listing.filter(
        F.col("modified_at") > copied_tables.select(F.min("at")).scalar()
    )
    changes = _changes(recent_files, tables, copied_tables).withColumn(
        "is_copy", F.lit(False)
    )
    aggregations = {
        "newer_files": F.sum,
        "newer_bytes": F.sum,
        "last_modified_at": F.max,
    }
    timeline = changes.unionByName(copied_tables, allowMissingColumns=True)
    return (
        with_running_aggregates(
            timeline, ["location"], ["at", "is_copy"], aggregations, backwards=True
        )
        .filter(F.col("is_copy") & (F.col("newer_files") > 0))
        .select(*TABLE_KEY, F.col("at").alias("copied_at"), *aggregations)
    )


def overwritten_copies(log: DataFrame) -> DataFrame:
    """Return tables whose latest copy was overwritten by another table, with the latest overwrite.

    A copy overwrites its entire target, including nested targets, but the log still shows the
    overwritten table as copied. Only the latest write to each target needs to be checked.
    """
    target = F.nullif(strip_trailing_slashes(F.col("target_location")), F.lit(""))
    writes = (
        log.filter(status.has_status_code(status.MIGRATED))
        .select(
            *lowercase_table_key(),
            target.alias("target"),
            F.col("logged_at").alias("copied_at"),
        )
        .dropna()
    )
    latest_writes = writes.groupBy(F.col("target").alias("folder")).agg(
        F.max(
            F.struct(F.col("copied_at").alias("at"), qualified_table_name().alias("by"))
        ).alias("write")
    )
    copies = explode_path_prefixes(
        deduplicate_by_table(writes, ["copied_at", "target"]), "target", "folder"
    )
    latest_overwrite = F.max("write")
    return (
        skew_safe_join(copies, latest_writes, ["folder"], "inner")
        .filter(F.col("write.at") > F.col("copied_at"))
        .groupBy(*TABLE_KEY, "target", "copied_at")
        .agg(
            latest_overwrite["by"].alias("overwritten_by"),
            latest_overwrite["at"].alias("overwritten_at"),
        )
    )


def source_cleanup_list(
    log: DataFrame, describe_rows: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return fully bootstrapped source locations that don't overlap a pending table's location."""
    latest_statuses = deduplicate_by_table(
        log.select(*lowercase_table_key(), *RECORD_ORDER), RECORD_ORDER
    )
    tables = join_log_summary(
        get_table_locations(describe_rows), latest_statuses, "left"
    )
    pending_tables = tables.filter(
        ~F.col("status_code").eqNullSafe(status.BOOTSTRAPPED)
    )
    candidates = (
        tables.filter(status.has_status_code(status.BOOTSTRAPPED))
        .groupBy("location")
        .agg(F.count("*").alias("table_count"))
    )
    metric_cols = ["file_count", "total_bytes"]
    location_sizes = (
        explode_path_prefixes(aggregate_files_by_folder(listing), "folder", "location")
        .groupBy("location")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    return (
        candidates.join(
            count_location_overlaps(candidates, pending_tables), "location", "left_anti"
        )
        .join(location_sizes, "location", "left")
        .fillna(0, metric_cols)
        .withColumnRenamed("location", "source_location")
    )
