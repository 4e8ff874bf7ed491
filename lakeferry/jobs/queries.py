"""Dry runs of jobs against the inventory in ``data_dir``, using a scratch folder and databases."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.times import timestamp_literal
from lakeferry.jobs.bootstrap import merge_outcomes
from lakeferry.jobs.dumps import export_dumps
from lakeferry.jobs.pool import DEFAULT_CONCURRENCY, run_concurrently
from lakeferry.operators.history import bootstrap_worklist
from lakeferry.scratch import new_scratch_path
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.datasets import load

logger = logging.getLogger(__name__)

DRY_RUN_LOG = ("migration", "tracking_log", "/migration/tracking_log")
SECOND_BATCH_START = datetime(2024, 4, 1)


def export_ddl_dumps(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Export the catalog's DDL to one SQL script per database."""
    output = output or new_scratch_path(spark, "dumps")
    files = export_dumps(load(spark, data_dir, "catalog_ddls"), output)
    logger.info("wrote the dumps to %s", output)
    return files
