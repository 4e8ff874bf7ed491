"""Recreate copied tables at the destination from the tracking log and record the outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import status
from lakeferry.functions.names import TABLE_KEY
from lakeferry.jobs.pool import DEFAULT_CONCURRENCY, validate_concurrency
from lakeferry.jobs.register import run_scripts
from lakeferry.operators.history import (
    bootstrap_worklist,
    merge,
    parse_exclusions,
    drop_invalidated_copies,
)
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.tracking_log import OutcomeLog, TrackingLog


def get_pending_scripts(
    records: DataFrame, outcomes: DataFrame, exclusions: str = ""
) -> DataFrame:
    """Return scripts for valid copies, skipping any already bootstrapped by an interrupted run."""
    last_bootstrapped_at = status.last_time_of(status.BOOTSTRAPPED).alias("done_at")
    return (
        bootstrap_worklist(drop_invalidated_copies(records), exclusions)
        .join(outcomes.groupBy(TABLE_KEY).agg(last_bootstrapped_at), TABLE_KEY, "left")
        .filter(F.isnull("done_at") | (F.col("done_at") < F.col("logged_at")))
        .drop("done_at")
    )


def merge_outcomes(log: TrackingLog, outcome_log: OutcomeLog) -> None:
    """Merge outcomes into the log, one current record per table, before deleting the outcome log."""
    log.update(lambda records: merge(records, outcome_log.outcomes()))
    outcome_log.remove()


def bootstrap_tables(
    catalog: Catalog,
    log_database: str,
    log_table: str,
    log_location: str,
    concurrency: int = DEFAULT_CONCURRENCY,
    exclusions: str = "",
) -> DataFrame:
    """Register every copied table not listed in ``exclusions`` and return the reconciled log.

    ``exclusions`` is a comma-separated list of ``database.table``. Outcomes are persisted
    incrementally, so rerunning the job resumes a run that was interrupted at any point.
    """
    validate_concurrency(concurrency)
    parse_exclusions(exclusions)
    log = TrackingLog(catalog, log_database, log_table, log_location)
    outcome_log = OutcomeLog(log)
    worklist = get_pending_scripts(log.records(), outcome_log.outcomes(), exclusions)
    for outcomes in run_scripts(catalog, worklist, concurrency):
        outcome_log.append(outcomes)
    merge_outcomes(log, outcome_log)
    return log.records()
