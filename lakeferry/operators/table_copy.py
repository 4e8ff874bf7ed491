"""Copy a table's rows to a new location so they read back unchanged with the original DDL."""

from __future__ import annotations

import dataclasses
import functools
import operator
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from lakeferry.functions import providers
from lakeferry.functions.hashing import row_hash
from lakeferry.functions.paths import parent_folder, partition_value
from lakeferry.operators.skew import skew_safe_join
from lakeferry.scratch import materialize
from lakeferry.sources import hadoop
from lakeferry.sources.listing import list_data_files
from lakeferry.sources.tables import TableLayout, StoredTable
from lakeferry.sources.tasks import enforce_no_errors


def _csv_write_options(read_options: dict[str, str]) -> dict[str, str]:
    """Return CSV write options that round-trip values for a reader using ``read_options``.

    By default the writer trims whitespace and truncates timestamps to milliseconds. It also
    interprets ``emptyValue`` differently from the reader.
    """
    return {
        "timestampformat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampntzformat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        **read_options,
        "emptyvalue": read_options.get("quote", '"') * 2,
        "ignoreleadingwhitespace": "false",
        "ignoretrailingwhitespace": "false",
    }


def build_table_writer(df: DataFrame, layout: TableLayout) -> DataFrameWriter:
    """Build a writer that stores ``df`` losslessly in ``layout``."""
    options = {key.lower(): value for key, value in layout.options.items()}
    route = providers.route_of(layout.format)
    if route == providers.CSV:
        options = _csv_write_options(options)
    elif route == providers.DELTA:
        options["mergeSchema"] = "true"
    writer = df.write.format(layout.format).options(**options)
    if layout.partition_columns:
        writer = writer.partitionBy(*layout.partition_columns)
    if buckets := layout.buckets:
        writer = writer.bucketBy(buckets.count, *buckets.columns)
        if buckets.sort_columns:
            writer = writer.sortBy(*buckets.sort_columns)
    return writer


def check_copy_preconditions(
    source: StoredTable, target: str, layout: TableLayout
) -> None:
    """Raise ``ValueError`` before any write if the copy would fail or damage its source."""
    if hadoop.trees_overlap(source.rows.sparkSession, source.location, target):
        raise ValueError(f"the target {target} overlaps the source {source.location}")
    schema = source.rows.schema
    source_cols = {name.lower() for name in schema.names}
    if missing_cols := [
        name for name in layout.partition_columns if name.lower() not in source_cols
    ]:
        raise ValueError(f"the table has no partition column {', '.join(missing_cols)}")
    nested_types = (ArrayType, MapType, StructType, VariantType)
    nested_cols = [
        field.name for field in schema if isinstance(field.dataType, nested_types)
    ]
    if nested_cols and layout.format == providers.CSV:
        raise ValueError(f"CSV can't hold the nested column {', '.join(nested_cols)}")


def copy_table(
    source: StoredTable,
    target: str,
    partition_by: Sequence[str] | None = None,
    writers: int | None = None,
) -> TableLayout:
    """Overwrite all of ``target`` with the rows of ``source`` and return the written layout.

    A copy that keeps the partitioning needs no shuffle: each task rewrites the files that it
    reads, regardless of partition skew. With ``partition_by`` the rows are rebalanced first, and
    Spark splits large partitions across several tasks. For a non-splittable source, such as a
    single compressed file, ``writers`` spreads the encoding across that many tasks. A failed
    write never falls back to a different layout.

    Spark clears the target before it reads a row. A non-empty target is therefore overwritten
    only after a full scan of the source, so a corrupt source can't destroy an earlier copy.
    """
    df, layout = source.rows, source.layout
    if partition_by is not None and tuple(partition_by) != layout.partition_columns:
        layout = dataclasses.replace(layout, partition_columns=tuple(partition_by))
    check_copy_preconditions(source, target, layout)
    if not hadoop.is_empty(df.sparkSession, target):
        df.write.format("noop").mode("append").save()
    if writers:
        df = df.repartition(writers, row_hash(df.schema))
    elif layout != source.layout:
        df = df.hint("rebalance", *layout.partition_columns)
    writer = (
        build_table_writer(df, layout)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    if layout.buckets is None:
        writer.save(target)
        return layout
    # Bucketed writes require saveAsTable. The table is external, so dropping it keeps the files.
    temp_table = f"lakeferry_{uuid.uuid4().hex}"
    try:
        writer.option("path", target).saveAsTable(temp_table)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")
    return layout


def _filter_to_partitions(df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the partitions in ``partitions_df``.

    Dynamic partition pruning applies to a plain equi-join but not to a null-safe join, so
    partitions with a null value are joined separately.
    """
    partition_cols = partitions_df.columns
    has_null = functools.reduce(operator.or_, map(F.isnull, partition_cols))
    null_key_df = skew_safe_join(
        df.filter(has_null),
        partitions_df,
        partition_cols,
        "left_semi",
        nulls_match=True,
    )
    return null_key_df.unionByName(df.join(partitions_df, partition_cols, "left_semi"))


def _list_stored_partitions(
    spark: SparkSession, location: str, partition_schema: StructType
) -> DataFrame:
    """Return the partition values parsed from the paths of the data files under ``location``."""
    files_df = enforce_no_errors(list_data_files(spark, location))
    folders_df = files_df.select(
        parent_folder(F.col("file_path")).alias("folder")
    ).distinct()
    raw_values = F.regexp_extract_all("folder", F.lit("/[^/=]*=([^/]*)"))
    values = [
        partition_value(F.get(raw_values, i)).cast(field.dataType)
        for i, field in enumerate(partition_schema)
    ]
    return (
        folders_df.filter(F.size(raw_values) == len(partition_schema))
        .select(values)
        .toDF(*partition_schema.names)
    )


def refresh_partitions(
    source: StoredTable,
    target: str,
    is_changed: Column,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Fully overwrite each partition with a row matching ``is_changed``, leaving others untouched.

    Returns each partition of the target with its ``outcome``: ``added``, ``replaced`` or ``kept``.
    """
    partition_cols = list(partition_by or source.layout.partition_columns)
    layout = dataclasses.replace(source.layout, partition_columns=tuple(partition_cols))
    if not partition_cols or layout.buckets:
        raise ValueError(
            "only a partitioned table without buckets can be refreshed in part"
        )
    check_copy_preconditions(source, target, layout)
    # Empty strings and nulls share a partition folder, so they must be rewritten together.
    string_cols = [
        name
        for name, dtype in source.rows.select(partition_cols).dtypes
        if dtype == "string"
    ]
    df = source.rows.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_cols}
    )
    existing_partitions_df = _list_stored_partitions(
        df.sparkSession, target, df.select(partition_cols).schema
    )
    outcome = (
        F.when(F.bool_and("is_changed"), "added")
        .when(F.bool_or("is_changed"), "replaced")
        .otherwise("kept")
    )
    plan_df = materialize(
        df.filter(is_changed)
        .select(*partition_cols, F.lit(True).alias("is_changed"))
        .union(existing_partitions_df.select(*partition_cols, F.lit(False)))
        .groupBy(partition_cols)
        .agg(outcome.alias("outcome"))
    )
    refresh_df = _filter_to_partitions(
        df, plan_df.filter(F.col("outcome") != "kept").select(partition_cols)
    )
    if layout != source.layout:
        refresh_df = refresh_df.hint("rebalance", *partition_cols)
    writer = build_table_writer(refresh_df, layout).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").save(target)
    return plan_df
