"""Streaming aggregations over the tracking log.

No watermarks are used, so late records are never dropped. All state is a maximum, a count or a set,
so results don't depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry.functions import status
from lakeferry.functions.names import TABLE_KEY
from lakeferry.functions.times import hour_start
from lakeferry.operators.history import RECORD_ORDER
from lakeferry.streaming.run import start_upserts
from lakeferry.streaming.store import KeyedTable

TABLE_STATE_SCHEMA = (
    "db_name string, table_name string, status string, status_code int, target_location string, "
    "logged_at timestamp_ntz, record_count bigint"
)
HOURLY_PROGRESS_SCHEMA = (
    "hour_start timestamp_ntz, attempts bigint, copied bigint, copy_failed bigint, "
    "bootstrapped bigint, bootstrap_failed bigint"
)
BOOTSTRAP_QUEUE_SCHEMA = (
    "db_name string, table_name string, copied_at timestamp_ntz, last_failed_at timestamp_ntz, "
    "is_waiting boolean"
)
_STATUS_BY_HOURLY_METRIC = {
    "copied": status.MIGRATED,
    "copy_failed": status.UNMIGRATED,
    "bootstrapped": status.BOOTSTRAPPED,
    "bootstrap_failed": status.BOOTSTRAP_FAILED,
}


def table_state(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table that :func:`follow_table_state` maintains in ``folder``."""
    return KeyedTable(spark, folder, TABLE_STATE_SCHEMA, TABLE_KEY)


def follow_table_state(
    records: DataFrame, folder: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each table's latest status and record count."""
    table_states = (
        records.groupBy(TABLE_KEY)
        .agg(
            F.max(F.struct(*RECORD_ORDER, "target_location")).alias("latest"),
            F.count("*").alias("record_count"),
        )
        .select(*TABLE_KEY, "latest.*", "record_count")
        .withColumn("status", status.status_name(F.col("status_code")))
    )
    return start_upserts(
        table_states, table_state(records.sparkSession, folder), progress, interval
    )


def open_hourly_progress(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table that :func:`follow_hourly_progress` maintains in ``folder``."""
    return KeyedTable(spark, folder, HOURLY_PROGRESS_SCHEMA, ["hour_start"])


def follow_hourly_progress(
    records: DataFrame, folder: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates records and upserts hourly attempt counts by status."""
    status_counts = [
        F.count_if(status.has_status_code(c)).alias(name)
        for name, c in _STATUS_BY_HOURLY_METRIC.items()
    ]
    hourly_counts = (
        records.select(*TABLE_KEY, *RECORD_ORDER)
        .dropDuplicates()
        .groupBy(hour_start(F.col("logged_at")).alias("hour_start"))
        .agg(F.count("*").alias("attempts"), *status_counts)
    )
    return start_upserts(
        hourly_counts,
        open_hourly_progress(records.sparkSession, folder),
        progress,
        interval,
    )


def _open_queue_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, BOOTSTRAP_QUEUE_SCHEMA, TABLE_KEY)


def read_bootstrap_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pending tables from the queue maintained by :func:`start_bootstrap_queue_stream`."""
    return (
        _open_queue_table(spark, folder).read().filter("is_waiting").drop("is_waiting")
    )


def start_bootstrap_queue_stream(
    records: DataFrame,
    outcomes: DataFrame,
    folder: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the queue of tables whose latest copy isn't registered yet.

    The two inputs are unioned rather than joined, so the state is only three timestamps per table.
    """
    columns = [*TABLE_KEY, *RECORD_ORDER]
    copied_at, failed_at, registered_at = map(status.last_time_of, status.COPIED_CODES)
    is_waiting = copied_at.isNotNull() & (
        registered_at.isNull() | (registered_at < copied_at)
    )
    queue = (
        records.select(columns)
        .union(
            outcomes.filter(~status.has_status_code(status.MIGRATED)).select(columns)
        )
        .dropna(subset=TABLE_KEY)
        .filter(status.has_status_code(*status.COPIED_CODES))
        .groupBy(TABLE_KEY)
        .agg(
            copied_at.alias("copied_at"),
            F.when(failed_at >= copied_at, failed_at).alias("last_failed_at"),
            is_waiting.alias("is_waiting"),
        )
    )
    return start_upserts(
        queue, _open_queue_table(records.sparkSession, folder), progress, interval
    )
