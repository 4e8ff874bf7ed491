"""Parse a catalog's ``DESCRIBE EXTENDED`` output, given as one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import TABLE_KEY
from lakeferry.functions.paths import strip_trailing_slashes
from lakeferry.functions.providers import UNKNOWN, route
from lakeferry.operators.skew import skew_safe_join
from lakeferry.sources.catalog import (
    DETAILS_HEADING,
    PARTITION_COLUMNS_HEADING,
    PARTITIONS_HEADING,
)

LABELS = {"table_type": "Type", "provider": "Provider", "source_location": "Location"}


def _is_section_end() -> Column:
    return (F.col("col_name") == "") | F.col("col_name").startswith("#")


def parse_detailed_tables(lines: DataFrame) -> DataFrame:
    """Return the type, provider, location, route and ``is_partitioned`` of tables with details.

    Only headings and labelled lines are shuffled, a few rows per table regardless of column count.
    A data column with the same name as a detail label is never mistaken for table metadata.
    """
    name = F.col("col_name")
    line_no = F.col("line_no")
    heading_line_no = F.min(F.when(name == DETAILS_HEADING, line_no)).over(
        Window.partitionBy(TABLE_KEY)
    )
    detail_aggs = [
        F.min_by(
            "data_type", F.when(F.col("is_detail") & (name == label), line_no)
        ).alias(column)
        for column, label in LABELS.items()
    ]
    return (
        lines.filter(name.isin(DETAILS_HEADING, PARTITIONS_HEADING, *LABELS.values()))
        .withColumn("is_detail", line_no > heading_line_no)
        .groupBy(TABLE_KEY)
        .agg(
            *detail_aggs, F.bool_or(name == PARTITIONS_HEADING).alias("is_partitioned")
        )
        .withColumn("route", route(F.col("provider")))
    )


def _join_details(tables: DataFrame, lines: DataFrame) -> DataFrame:
    defaults = {"is_partitioned": False, "route": UNKNOWN}
    return tables.join(parse_detailed_tables(lines), TABLE_KEY, "left").fillna(defaults)


def catalog_tables(lines: DataFrame) -> DataFrame:
    """Return every described table and view, with the columns of :func:`parse_detailed_tables`."""
    return _join_details(lines.select(TABLE_KEY).distinct(), lines)


def with_location(tables: DataFrame) -> DataFrame:
    """Add ``location``: the source location without trailing slashes."""
    return tables.withColumn(
        "location", strip_trailing_slashes(F.col("source_location"))
    )


def get_table_locations(lines: DataFrame) -> DataFrame:
    """Return the name and ``location`` of each table that has a storage location."""
    return (
        with_location(parse_detailed_tables(lines))
        .select(*TABLE_KEY, "location")
        .dropna()
    )


def _mark_column_lines(lines: DataFrame) -> DataFrame:
    section_ends = (
        lines.filter(_is_section_end())
        .groupBy(TABLE_KEY)
        .agg(F.min("line_no").alias("end"))
    )
    is_before_end = F.col("end").isNull() | (F.col("line_no") < F.col("end"))
    return skew_safe_join(lines, section_ends, TABLE_KEY).withColumn(
        "is_column", is_before_end
    )


def filter_column_lines(lines: DataFrame) -> DataFrame:
    """Return the column definition lines: those before a table's first blank line or heading."""
    return _mark_column_lines(lines).filter("is_column").select(lines.columns)


def table_details(lines: DataFrame) -> DataFrame:
    """Return the type, provider, location, copy route and column count of every table and view."""
    column_count = F.count_if("is_column").cast("int").alias("column_count")
    counts_by_table = _mark_column_lines(lines).groupBy(TABLE_KEY).agg(column_count)
    return _join_details(counts_by_table, lines).select(
        *TABLE_KEY, *LABELS, "route", "column_count"
    )


def partition_columns(lines: DataFrame, end_at_heading: bool = True) -> DataFrame:
    """Return one row per partition column, with its ``ordinal`` in the table's partitioning.

    The partition section ends at a blank line or, with ``end_at_heading``, at an earlier heading.
    """
    table_window = Window.partitionBy(TABLE_KEY).orderBy("line_no")
    lookahead_window = table_window.orderBy(F.desc("line_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_end = F.lit(end_at_heading) | (F.col("col_name") == "")
    sections = (
        lines.filter(_is_section_end())
        .withColumn(
            "end", F.min(F.when(is_end, F.col("line_no"))).over(lookahead_window)
        )
        .filter(F.col("col_name") == PARTITION_COLUMNS_HEADING)
        .groupBy(TABLE_KEY)
        .agg(F.min("line_no").alias("start"), F.min("end").alias("end"))
    )
    line_no = F.col("line_no")
    return (
        skew_safe_join(lines, sections, TABLE_KEY, "inner")
        .filter(
            (line_no > F.col("start"))
            & (F.col("end").isNull() | (line_no < F.col("end")))
        )
        .select(
            *TABLE_KEY,
            (F.row_number().over(table_window) - 1).alias("ordinal"),
            F.col("col_name").alias("column_name"),
            F.col("data_type").alias("column_type"),
        )
    )
