"""Ingest a stream of manifest entries and maintain one routed copy request per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry import schemas
from lakeferry.functions.names import TABLE_KEY
from lakeferry.operators.descriptions import catalog_tables
from lakeferry.operators.manifest import parse_entries
from lakeferry.scratch import materialize
from lakeferry.streaming.run import start, start_upserts
from lakeferry.streaming.store import KeyedTable

COPY_REQUESTS_SCHEMA = (
    "db_name string, table_name string, entry_id bigint, new_location string, entry_count bigint, "
    "route string"
)
INVALID_ENTRIES_SCHEMA = f"{schemas.MANIFEST_ENTRIES}, cause string"


def open_copy_requests(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the copy requests table that :func:`start_manifest_streams` maintains in ``folder``."""
    return KeyedTable(spark, f"{folder}/requests", COPY_REQUESTS_SCHEMA, TABLE_KEY)


def read_invalid_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries rejected by :func:`start_manifest_streams`, each with its ``cause``."""
    return spark.read.schema(INVALID_ENTRIES_SCHEMA).parquet(f"{folder}/unusable")


def start_manifest_streams(
    entries: DataFrame,
    describe_rows: DataFrame,
    folder: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start one stream to upsert each table's latest valid entry and one to store invalid entries.

    ``describe_rows`` is the catalog's DESCRIBE output. It is aggregated to one row per table only
    once and reused across batches.
    """
    routes = materialize(catalog_tables(describe_rows).select(*TABLE_KEY, "route"))
    parsed_entries = parse_entries(entries)
    has_target = (F.col("new_location") != "").eqNullSafe(True)
    # Aggregate before the join, since Spark can't split a skewed join key in this stream.
    requests = (
        parsed_entries.filter(has_target)
        .groupBy(TABLE_KEY)
        .agg(
            F.max(F.struct("entry_id", "new_location")).alias("newest"),
            F.count("*").alias("entry_count"),
        )
        .join(routes, TABLE_KEY)
        .select(*TABLE_KEY, "newest.*", "entry_count", "route")
    )
    cause = (
        F.when(F.isnull("db_name") | F.isnull("table_name"), "bad_name")
        .when(F.isnull("route"), "not_found")
        .when(~has_target, "no_target")
    )
    invalid_entries = (
        parsed_entries.join(routes, TABLE_KEY, "left")
        .withColumn("cause", cause)
        .filter(F.col("cause").isNotNull())
        .select(schemas.column_names(INVALID_ENTRIES_SCHEMA))
    )
    invalid_writer = invalid_entries.writeStream.format("parquet").option(
        "path", f"{folder}/unusable"
    )
    requests_table = open_copy_requests(entries.sparkSession, folder)
    return [
        start_upserts(requests, requests_table, f"{checkpoint_dir}/requests", interval),
        start(invalid_writer, f"{checkpoint_dir}/unusable", interval),
    ]
