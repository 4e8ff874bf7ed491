"""Derive each table's current state from the append-only tracking log.

Deduplication uses an aggregation rather than a window: partial aggregation runs before the
shuffle, so a table with a third of all records costs no more than any other. Ties are broken by
the remaining columns, which makes the result independent of input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.functions import status
from lakeferry.functions.names import TABLE_KEY, qualified_table_name
from lakeferry.functions.paths import strip_trailing_slashes
from lakeferry.operators.skew import skew_safe_join

RECORD_ORDER = ["logged_at", "status_code"]
OUTCOME_COLUMNS = ["status", "status_code", "reason", "logged_at"]


def deduplicate_by_table(
    df: DataFrame, order_by: Sequence[str], earliest: bool = False
) -> DataFrame:
    """Return the key and ``order_by`` columns of each table's last (or ``earliest``) record."""
    selected_record = (F.min if earliest else F.max)(F.struct(*order_by))
    return (
        df.groupBy(TABLE_KEY)
        .agg(selected_record.alias("chosen"))
        .select(*TABLE_KEY, "chosen.*")
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each table, with all its columns."""
    tiebreak_cols = [
        name for name in df.columns if name not in TABLE_KEY + RECORD_ORDER
    ]
    return deduplicate_by_table(df, RECORD_ORDER + tiebreak_cols).select(df.columns)


def join_log_summary(
    tables_df: DataFrame, summary_df: DataFrame, how: str
) -> DataFrame:
    """Join ``tables_df`` to a summary with one row per lowercase key, preserving its key casing."""
    renamed_df = summary_df.withColumnsRenamed(
        {name: f"logged_{name}" for name in TABLE_KEY}
    )
    join_condition = [F.lower(name) == F.col(f"logged_{name}") for name in TABLE_KEY]
    return tables_df.join(renamed_df, join_condition, how).drop(
        *(f"logged_{name}" for name in TABLE_KEY)
    )


def get_table_states(log_df: DataFrame) -> DataFrame:
    """Return each table's latest record, first attempt and record count."""
    return (
        log_df.groupBy(TABLE_KEY)
        .agg(
            F.max(F.struct(*RECORD_ORDER, "target_location", "reason")).alias("last"),
            F.min(F.struct(*RECORD_ORDER)).alias("first"),
            F.count("*").alias("record_count"),
        )
        .select(
            *TABLE_KEY,
            "last.status_code",
            "last.target_location",
            "last.reason",
            "last.logged_at",
            F.col("first.status_code").alias("first_status_code"),
            F.col("first.logged_at").alias("first_logged_at"),
            "record_count",
        )
    )


def drop_invalidated_copies(log_df: DataFrame) -> DataFrame:
    """Drop log records that precede a failed copy of the same table to the same target.

    The failed attempt may have cleared or modified the target, so earlier records are stale.
    """
    target = strip_trailing_slashes(F.col("target_location"))
    keyed_df = log_df.withColumn("copy", F.array(*map(F.lower, TABLE_KEY), target))
    failed_df = keyed_df.filter(status.has_status_code(status.UNMIGRATED))
    last_failure_df = failed_df.groupBy("copy").agg(
        F.max("logged_at").alias("failed_at")
    )
    is_valid = F.isnull("failed_at") | (F.col("failed_at") <= F.col("logged_at"))
    return (
        skew_safe_join(keyed_df, last_failure_df, ["copy"])
        .filter(is_valid)
        .select(log_df.columns)
    )


def parse_exclusions(text: str) -> list[tuple[str, str]]:
    """Parse a list like ``"sales.orders, ops.runs"`` into (database, table) pairs; ``[]`` if blank."""
    if not text.strip():
        return []
    table_keys = [tuple(item.strip().split(".")) for item in text.split(",")]
    for parts in table_keys:
        if len(parts) != 2 or not all(parts):
            raise ValueError(
                f"an exclusion must be database.table, not {'.'.join(parts)!r}"
            )
    return table_keys


def _not_excluded(exclusions: str, broad: bool) -> Column:
    excluded_keys = parse_exclusions(exclusions)
    if not excluded_keys:
        return F.lit(True)
    if broad:
        databases, tables = zip(*excluded_keys)
        return ~F.col("db_name").isin(*databases) & ~F.col("table_name").isin(*tables)
    is_excluded = qualified_table_name().isin(*map(".".join, excluded_keys))
    return ~is_excluded.eqNullSafe(True)


def _get_bootstrap_candidates(log_df: DataFrame) -> DataFrame:
    pending_statuses = (
        status.NAMES[status.MIGRATED],
        status.NAMES[status.BOOTSTRAP_FAILED],
    )
    return log_df.filter(
        F.col("status").isin(*pending_statuses) & F.col("ddl").isNotNull()
    )


def bootstrap_worklist(log_df: DataFrame, exclusions: str = "") -> DataFrame:
    """Return the DDL script of the latest candidate for each table that isn't excluded.

    A candidate is a record that has a script and the status ``migrated`` or ``bootstrap_failed``.
    """
    is_eligible = (F.col("ddl") != status.NULL_PLACEHOLDER) & _not_excluded(
        exclusions, broad=False
    )
    latest_df = deduplicate_by_table(
        _get_bootstrap_candidates(log_df).filter(is_eligible), ["logged_at", "ddl"]
    )
    return latest_df.select(*TABLE_KEY, "ddl", "logged_at")


def build_broad_bootstrap_worklist(
    log_df: DataFrame, exclusions: str = ""
) -> DataFrame:
    """Return each table's earliest candidate, matching exclusions on database or table name alone.

    This shows what a bootstrap under these broader rules has run, for comparison with
    :func:`bootstrap_worklist`.
    """
    candidates_df = _get_bootstrap_candidates(log_df).filter(
        _not_excluded(exclusions, broad=True)
    )
    earliest_df = deduplicate_by_table(
        candidates_df, ["logged_at", "ddl"], earliest=True
    )
    return earliest_df.select(*TABLE_KEY, "ddl", "logged_at")


def merge(log_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Like :func:`reconcile`, with ``is_carried`` flagging records unchanged from the log."""
    latest_outcomes_df = get_latest_records(
        outcomes_df.select(*TABLE_KEY, *OUTCOME_COLUMNS)
    )
    updates_df = latest_outcomes_df.select(
        *TABLE_KEY, F.struct(*OUTCOME_COLUMNS).alias("outcome")
    )
    columns = schemas.column_names(schemas.TRACKING_LOG)
    is_unchanged = F.isnull("outcome") | (
        F.col("outcome") == F.struct(*OUTCOME_COLUMNS)
    )
    return (
        get_latest_records(log_df.select(columns))
        .join(updates_df, TABLE_KEY, "left")
        .withColumn(schemas.IS_CARRIED, is_unchanged)
        .withColumns(
            {name: F.coalesce(f"outcome.{name}", name) for name in OUTCOME_COLUMNS}
        )
        .select(*columns, schemas.IS_CARRIED)
    )


def reconcile(log_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return each logged table's latest record, updated with its latest bootstrap outcome.

    Both sides are deduplicated first, so outcomes left by interrupted runs can't fan out the join.
    """
    return merge(log_df, outcomes_df).drop(schemas.IS_CARRIED)
