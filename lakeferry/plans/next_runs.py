"""Plan manifests for upcoming runs: select entries to retry and split tables into copy waves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import status
from lakeferry.functions.names import TABLE_KEY, lowercase_table_key
from lakeferry.functions.paths import strip_trailing_slashes
from lakeferry.operators.descriptions import get_table_locations
from lakeferry.operators.locations import (
    aggregate_files_by_folder,
    with_innermost_location,
)
from lakeferry.operators.manifest import parse_entries
from lakeferry.operators.skew import skew_safe_join, with_global_row_number


def with_done_flag(parsed_entries: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``is_done``: whether the log shows the entry's table copied to its target location."""
    copies = log.filter(status.has_status_code(*status.COPIED_CODES)).select(
        *lowercase_table_key(),
        strip_trailing_slashes(F.col("target_location")).alias("place"),
    )
    requests = parsed_entries.withColumn(
        "place", strip_trailing_slashes(F.col("new_location"))
    )
    completed_copies = copies.distinct().withColumn("is_done", F.lit(True))
    return (
        skew_safe_join(requests, completed_copies, [*TABLE_KEY, "place"])
        .fillna(False, ["is_done"])
        .drop("place")
    )


def get_retry_entries(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Return pending manifest entries, with the retry reason in ``cause``."""
    attempts = log.groupBy(*lowercase_table_key()).agg(
        F.bool_or(status.has_status_code(*status.COPIED_CODES)).alias("ever_copied")
    )
    cause = (
        F.when(F.isnull("ever_copied"), "never_tried")
        .when(F.col("ever_copied"), "new_target")
        .otherwise("not_copied")
    )
    pending_entries = with_done_flag(parse_entries(entries), log).filter(
        ~F.col("is_done")
    )
    return skew_safe_join(pending_entries, attempts, TABLE_KEY).select(
        "entry_id", "full_name", "new_location", cause.alias("cause")
    )


def assign_copy_waves(
    entries: DataFrame, describe_rows: DataFrame, listing: DataFrame, num_waves: int
) -> DataFrame:
    """Assign each requested table a 1-based ``wave``, roughly balancing total bytes across waves.

    Tables are assigned by descending size in snake order (1..n, then n..1). Each table is no
    larger than any table from the previous round, so a wave exceeds any other by at most the
    size of its largest table.
    """
    if num_waves < 1:
        raise ValueError("there must be at least one wave")
    first_entry = F.min(F.struct("entry_id", "new_location"))
    requests = (
        parse_entries(entries.filter(F.col("new_location") != ""))
        .groupBy(TABLE_KEY)
        .agg(first_entry.new_location.alias("new_location"))
    )
    tables = get_table_locations(describe_rows)
    location_sizes = (
        with_innermost_location(
            aggregate_files_by_folder(listing).select("folder", "total_bytes"), tables
        )
        .groupBy("location")
        .agg(F.sum("total_bytes").alias("total_bytes"))
    )
    table_sizes = skew_safe_join(
        requests.join(tables, TABLE_KEY), location_sizes, ["location"]
    ).select(
        *TABLE_KEY,
        "new_location",
        F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"),
    )
    cycle_position = F.pmod("rank", F.lit(2 * num_waves))
    wave = F.least(cycle_position + 1, 2 * num_waves - cycle_position).cast("int")
    ranked_tables = with_global_row_number(
        table_sizes, [F.desc("total_bytes"), *map(F.col, TABLE_KEY)], "rank"
    )
    return ranked_tables.withColumn("wave", wave).drop("rank")
