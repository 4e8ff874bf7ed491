"""Parse and validate manifest entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import ddl
from lakeferry.functions.names import IDENTIFIER, TABLE_KEY, get_name_part
from lakeferry.functions.paths import strip_trailing_slashes
from lakeferry.operators.skew import skew_safe_join

VALIDATION_FLAGS = ["bad_name", "no_target", "repeated_table", "repeated_target"]


def parse_entries(entries_df: DataFrame) -> DataFrame:
    """Add ``db_name``, ``table_name`` and ``target``, the location without trailing slashes.

    Each is null if missing from the entry.
    """
    full_name = F.trim(F.lower("full_name"))
    return entries_df.withColumns(
        {
            "db_name": get_name_part(full_name, 1),
            "table_name": get_name_part(full_name, 2),
            "target": F.nullif(
                strip_trailing_slashes(F.col("new_location")), F.lit("")
            ),
        }
    )


def get_requested_tables(entries_df: DataFrame) -> DataFrame:
    """Return the distinct tables in the manifest, with their ``entry_count``."""
    table_keys_df = parse_entries(entries_df).select(TABLE_KEY).dropna()
    return table_keys_df.groupBy(TABLE_KEY).agg(F.count("*").alias("entry_count"))


def flag_duplicates(parsed_df: DataFrame) -> DataFrame:
    """Flag entries that share a table or a target with another entry."""

    def find_duplicate_keys(keys: Sequence[str], flag_col: str) -> DataFrame:
        return (
            parsed_df.groupBy(*keys)
            .agg((F.count("*") > 1).alias(flag_col))
            .filter(flag_col)
        )

    flagged_df = skew_safe_join(
        parsed_df, find_duplicate_keys(TABLE_KEY, "repeated_table"), TABLE_KEY
    )
    flagged_df = skew_safe_join(
        flagged_df, find_duplicate_keys(["target"], "repeated_target"), ["target"]
    )
    return flagged_df.fillna(False, ["repeated_table", "repeated_target"])


def validate_manifest(entries_df: DataFrame) -> DataFrame:
    """Flag malformed names, missing targets, and duplicate tables or targets."""
    is_valid_name = F.trim("full_name").rlike(rf"\A{IDENTIFIER}\.{IDENTIFIER}\z")
    return (
        flag_duplicates(parse_entries(entries_df))
        .withColumns(
            {
                "bad_name": ~is_valid_name.eqNullSafe(True),
                "no_target": F.isnull("target"),
            }
        )
        .select(
            "entry_id",
            *TABLE_KEY,
            *VALIDATION_FLAGS,
            (~F.greatest(*VALIDATION_FLAGS)).alias("accepted"),
        )
    )


def find_coverage_gaps(entries_df: DataFrame, definitions_df: DataFrame) -> DataFrame:
    """Find tables missing from the manifest (``unlisted``) or the catalog (``not_in_catalog``)."""
    catalog_df = definitions_df.select(
        *TABLE_KEY,
        ddl.is_view(F.col("ddl")).alias("is_view"),
        F.lit(True).alias("in_catalog"),
    )
    finding = F.when(F.isnull("entry_count"), "unlisted").when(
        F.isnull("in_catalog"), "not_in_catalog"
    )
    return (
        get_requested_tables(entries_df)
        .join(catalog_df, TABLE_KEY, "full")
        .select(*TABLE_KEY, finding.alias("finding"), "entry_count", "is_view")
        .filter(F.col("finding").isNotNull())
        .fillna(0, ["entry_count"])
    )
