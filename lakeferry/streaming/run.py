"""Helpers to read a folder, table or log as a stream and to start checkpointed queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakeferry import schemas
from lakeferry.functions import providers
from lakeferry.sources.tables import StoredTable
from lakeferry.sources.tracking_log import TrackingLog
from lakeferry.streaming.store import KeyedTable


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(source: StoredTable) -> DataFrame:
    """Read a table's existing and new rows as a stream, using its own schema and options."""
    layout = source.layout
    reader = source.rows.sparkSession.readStream.format(layout.format).options(
        **layout.options
    )
    if layout.format != providers.DELTA:
        reader = reader.schema(source.rows.schema)
    return reader.load(source.location)


def read_log_stream(log: TrackingLog) -> DataFrame:
    """Stream each log record once, when first written, skipping copies carried over by merges."""
    schema = f"{schemas.TRACKING_LOG}, {schemas.IS_CARRIED} boolean"
    records = read_folder_stream(log.catalog.spark, log.all_folders(), schema)
    return records.filter(~F.col(schemas.IS_CARRIED).eqNullSafe(True)).drop(
        schemas.IS_CARRIED
    )


def parse_interval_seconds(spark: SparkSession, interval: str) -> float:
    """Convert an interval string such as ``"5 minutes"`` to seconds."""
    end_time = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast("interval")
    return spark.range(1).select(F.unix_millis(end_time)).first()[0] / 1000


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir``.

    The query triggers every ``interval``, such as ``"1 minute"``. If no interval is given, it
    processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_upserts(
    updates: DataFrame, table: KeyedTable, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a stream that upserts the changed rows of an aggregation into ``table``."""
    writer = updates.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(writer, checkpoint_dir, interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate, raising as soon as any of them fails."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]
