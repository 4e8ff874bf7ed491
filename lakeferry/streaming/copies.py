"""Incrementally copy new rows and files so that no backlog remains at cutover."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeferry.jobs.trees import require_disjoint_paths, require_folder
from lakeferry.operators.table_files import STREAM_LOG
from lakeferry.operators.trees import STAGING_FOLDER, WORKSPACE_ROOTS
from lakeferry.scratch import checkpoint
from lakeferry.sources import hadoop
from lakeferry.sources.files import (
    copy_files,
    filter_existing_files,
    repartition_by_size,
)
from lakeferry.sources.listing import normalize_roots, walk
from lakeferry.sources.mounts import Mounts
from lakeferry.sources.tasks import get_first_failure, require_success
from lakeferry.streaming.run import read_folder_stream, parse_interval_seconds, start

logger = logging.getLogger(__name__)

FILE_QUEUE_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"


def start_table_copy_stream(
    stream_df: DataFrame,
    target: str,
    partition_by: Sequence[str],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming row exactly once to the Parquet copy at ``target``.

    Spark's file sink logs the files of each committed batch, so files from an interrupted batch
    are never read. There is no shuffle, so a skewed partition is written by many tasks.
    """
    spark = stream_df.sparkSession
    if not (
        hadoop.is_empty(spark, target) or hadoop.exists(spark, f"{target}/{STREAM_LOG}")
    ):
        raise ValueError(
            f"{target} holds a copy that no stream wrote; its rows would be doubled"
        )
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", target)
    )
    return start(writer, checkpoint_dir, interval)


def _enqueue_changed_files(listing: DataFrame, queue_dir: str) -> None:
    """Enqueue listed files unless already queued with the same size and modification time."""
    spark = listing.sparkSession
    if failure := get_first_failure(listing):
        logger.warning("can't follow %s", failure)
    hadoop.make_folder(spark, queue_dir)
    queued_files = spark.read.schema(FILE_QUEUE_SCHEMA).parquet(queue_dir)
    listed_files = listing.filter(~F.col("is_folder") & F.isnull("error")).select(
        queued_files.columns
    )
    changed_files = checkpoint(listed_files.subtract(queued_files))
    if not changed_files.isEmpty():
        changed_files.write.mode("append").parquet(queue_dir)


def run_file_copy_stream(
    spark: SparkSession,
    source: str,
    staging: str,
    checkpoint_dir: str,
    roots: Sequence[str] = WORKSPACE_ROOTS,
    interval: str | None = None,
    mounts: Mounts = Mounts(),
) -> None:
    """Copy new and modified files under ``roots`` to the staging location.

    The source tree is scanned every ``interval``, or once if no interval is given. Changed paths
    are queued under ``checkpoint_dir`` and copied by a stream. Hidden, empty and large files get
    no special handling. Files deleted since the scan are skipped. A write error fails the batch,
    which is retried on restart.
    """
    source_tree = require_folder(spark, source, mounts)
    roots = normalize_roots(roots)
    target_tree = hadoop.resolve_tree_spec(
        spark, staging.rstrip("/") + STAGING_FOLDER, mounts
    )
    require_disjoint_paths(spark, source_tree, target_tree, roots)
    queue_dir = f"{checkpoint_dir}/arrivals"
    poll_seconds = interval and parse_interval_seconds(spark, interval)

    def copy_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.groupBy("file_path").agg(
            F.max("size_bytes").alias("size_bytes")
        )
        report = copy_files(repartition_by_size(files), source_tree, target_tree)
        require_success(
            filter_existing_files(report.filter(F.isnotnull("error")), source_tree)
        )

    while True:
        _enqueue_changed_files(walk(spark, source_tree, roots), queue_dir)
        writer = read_folder_stream(
            spark, queue_dir, FILE_QUEUE_SCHEMA
        ).writeStream.foreachBatch(copy_batch)
        start(writer, f"{checkpoint_dir}/copies", None).awaitTermination()
        if not interval:
            return
        time.sleep(poll_seconds)
