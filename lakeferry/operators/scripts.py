"""Build, split and validate the DDL scripts that recreate tables at the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import ddl, status
from lakeferry.functions.names import TABLE_KEY, lowercase_table_key
from lakeferry.operators.descriptions import filter_column_lines
from lakeferry.operators.history import deduplicate_by_table, join_log_summary
from lakeferry.operators.manifest import parse_entries
from lakeferry.operators.skew import skew_safe_join


def _filter_records_with_ddl(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.col("ddl") != status.NULL_PLACEHOLDER)


def build_destination_scripts(
    entries_df: DataFrame, definitions_df: DataFrame
) -> DataFrame:
    """Build the destination DDL script for each manifest entry with a table and a location."""
    requests_df = parse_entries(entries_df).filter(F.col("new_location") != "")
    tables_df = definitions_df.filter(ddl.is_table(F.col("ddl")))
    script = ddl.build_destination_script(
        *map(F.col, ("ddl", *TABLE_KEY, "new_location"))
    )
    return requests_df.join(tables_df, TABLE_KEY).select(
        "entry_id", *TABLE_KEY, script.alias("script")
    )


def explode_script_statements(log_df: DataFrame) -> DataFrame:
    """Return one row per statement of each distinct logged script, numbered from 0."""
    scripts_df = _filter_records_with_ddl(log_df).select(*TABLE_KEY, "ddl").distinct()
    return scripts_df.withColumn("script_sha256", F.sha2("ddl", 256)).select(
        *TABLE_KEY,
        "script_sha256",
        F.posexplode(ddl.statements(F.col("ddl"))).alias("ordinal", "statement_text"),
    )


def find_mismatched_scripts(log_df: DataFrame) -> DataFrame:
    """Find log records whose script doesn't match their table name or target location."""
    parsed_fields = F.struct(
        ddl.created_name(F.col("ddl")).alias("name"),
        ddl.extract_location(F.col("ddl")).alias("ddl_location"),
    )
    # Use a generator (inline) so each script is parsed once, not again by every filter below.
    parsed_df = _filter_records_with_ddl(log_df).select(
        *TABLE_KEY, "target_location", F.inline(F.array(parsed_fields))
    )
    comparison_df = parsed_df.select(
        *TABLE_KEY,
        "target_location",
        ddl.unquote_name_part(F.col("name"), 1).alias("ddl_db"),
        ddl.unquote_name_part(F.col("name"), 2).alias("ddl_table"),
        "ddl_location",
    )
    name_matches = (F.lower("ddl_db") == F.lower("db_name")) & (
        F.lower("ddl_table") == F.lower("table_name")
    )
    location_matches = F.col("ddl_location") == F.col("target_location")
    return (
        comparison_df.withColumn("wrong_name", ~name_matches.eqNullSafe(True))
        .withColumn("wrong_location", ~location_matches.eqNullSafe(True))
        .filter(F.col("wrong_name") | F.col("wrong_location"))
        .distinct()
    )


def schema_drift(log_df: DataFrame, describe_df: DataFrame) -> DataFrame:
    """Find columns ``added`` to or ``dropped`` from a source table since its last logged copy."""
    migrated_df = log_df.filter(
        status.has_status_code(status.MIGRATED) & ddl.has_using_clause(F.col("ddl"))
    )
    latest_df = deduplicate_by_table(
        migrated_df.select(*lowercase_table_key(), "logged_at", "ddl"),
        ["logged_at", "ddl"],
    )
    scripts_df = join_log_summary(
        describe_df.select(TABLE_KEY).distinct(), latest_df, "inner"
    )
    logged_columns_df = scripts_df.select(
        *TABLE_KEY, F.explode(ddl.extract_column_names(F.col("ddl"))).alias("col_name")
    ).withColumns(
        {"col_name": F.replace("col_name", F.lit("`")), "is_current": F.lit(False)}
    )
    current_columns_df = skew_safe_join(
        filter_column_lines(describe_df),
        scripts_df.select(TABLE_KEY),
        TABLE_KEY,
        "left_semi",
    )
    return (
        current_columns_df.select(
            *TABLE_KEY, "col_name", F.lit(True).alias("is_current")
        )
        .unionByName(logged_columns_df)
        .groupBy(*TABLE_KEY, F.lower("col_name").alias("column_name"))
        .agg(
            F.min("is_current").alias("only_current"),
            F.max("is_current").alias("current"),
        )
        .filter(F.col("only_current") | ~F.col("current"))
        .select(
            *TABLE_KEY,
            "column_name",
            F.when(F.col("current"), "added").otherwise("dropped").alias("drift"),
        )
    )
