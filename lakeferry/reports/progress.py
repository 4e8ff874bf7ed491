"""Reports on migration progress and throughput."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions import status
from lakeferry.functions.names import TABLE_KEY, lowercase_table_key
from lakeferry.functions.times import timestamp_literal, seconds_between
from lakeferry.operators.history import RECORD_ORDER, deduplicate_by_table
from lakeferry.operators.manifest import parse_entries, get_requested_tables
from lakeferry.operators.skew import with_running_aggregates


def migration_progress(
    entries: DataFrame, log: DataFrame, start: datetime
) -> DataFrame:
    """Count manifest entries and copies logged after ``start`` for each database.

    The row with a null ``db_name`` holds the grand total.
    """
    requests = parse_entries(entries).select("db_name", F.lit(True).alias("is_request"))
    copies = log.filter(
        status.has_status_code(status.MIGRATED)
        & (F.col("logged_at") > timestamp_literal(start))
    )
    by_database = (
        copies.select(*lowercase_table_key())
        .unionByName(requests, allowMissingColumns=True)
        .filter(F.col("db_name") != "")
        .groupBy("db_name")
        .agg(
            F.count("is_request").alias("requested"),
            F.count_if(F.isnull("is_request")).alias("migrated_records"),
            F.count_distinct("table_name").alias("migrated_tables"),
        )
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in by_database.columns[1:]
    ]
    return by_database.unionByName(by_database.agg(*totals), allowMissingColumns=True)


def status_by_database(log: DataFrame) -> DataFrame:
    """Return the count and share of each database's tables by current status."""
    database_total = F.sum("table_count").over(Window.partitionBy("db_name"))
    return (
        deduplicate_by_table(log, RECORD_ORDER)
        .groupBy("db_name", status.status_name(F.col("status_code")).alias("status"))
        .agg(F.count("*").alias("table_count"))
        .withColumn("table_share", F.col("table_count") / database_total)
    )


def daily_status_backlog(log: DataFrame) -> DataFrame:
    """Count the tables in each status at the end of each day covered by the log.

    A table contributes +1 on the day it enters a status and -1 on the day it leaves. Only the
    running totals are exploded across dates, never the per-table rows. Every window partition
    holds at most one row per day.
    """
    next_day = F.lead("day").over(Window.partitionBy(TABLE_KEY).orderBy("day"))
    status_intervals = (
        log.groupBy(*TABLE_KEY, F.to_date("logged_at").alias("day"))
        .agg(F.max(F.struct(*RECORD_ORDER)).status_code.alias("status_code"))
        .withColumn("left_on", next_day)
    )
    count_changes = F.stack(F.lit(2), "day", F.lit(1), "left_on", F.lit(-1)).alias(
        "day", "change"
    )
    window = Window.partitionBy("status_code").orderBy("day")
    last_day = log.select(F.to_date(F.max("logged_at"))).scalar()
    return (
        status_intervals.select("status_code", count_changes)
        .filter(F.col("day").isNotNull())
        .groupBy("status_code", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "table_count": F.sum("change").over(window),
                "until": F.lead("day").over(window) - 1,
            }
        )
        .filter(F.col("table_count") > 0)
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("log_date", F.explode(F.sequence("day", "until")))
        .select("log_date", "status_code", "table_count")
    )


def status_transitions(log: DataFrame) -> DataFrame:
    """Return the count and mean duration of each transition between status codes."""
    steps = log.select(*TABLE_KEY, *RECORD_ORDER).distinct()
    steps = steps.withColumn("before", F.struct(*RECORD_ORDER))
    transitions = with_running_aggregates(
        steps, TABLE_KEY, RECORD_ORDER, {"before": F.max}
    )
    seconds = seconds_between(F.col("before.logged_at"), F.col("logged_at"))
    return transitions.groupBy(
        F.col("before.status_code").alias("from_code"),
        F.col("status_code").alias("to_code"),
    ).agg(
        F.count("*").alias("transition_count"),
        F.count_distinct(F.struct(*TABLE_KEY)).alias("table_count"),
        F.try_divide(F.sum(seconds).cast("double"), F.count(seconds)).alias(
            "mean_seconds"
        ),
    )


def compute_bootstrap_delay(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """As-of join each bootstrap outcome to the latest copy at or before it, and add the delay."""
    copies = log.filter(status.has_status_code(status.MIGRATED)).select(
        *TABLE_KEY, "logged_at", F.col("logged_at").alias("copied_at")
    )
    attempts = outcomes.select(*TABLE_KEY, "status_code", "logged_at")
    # Copies have a null status code here, so they sort before outcomes with the same timestamp.
    timeline = attempts.unionByName(copies, allowMissingColumns=True).dropna(
        subset=TABLE_KEY
    )
    delay = F.floor(seconds_between(F.col("copied_at"), F.col("logged_at"))).cast(
        "bigint"
    )
    return (
        with_running_aggregates(
            timeline.distinct(), TABLE_KEY, RECORD_ORDER, {"copied_at": F.max}
        )
        .filter(F.col("status_code").isNotNull())
        .withColumn("delay_seconds", delay)
    )


def completion_forecast(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Estimate each database's copy rate and days remaining with a least-squares fit.

    The fit is to the cumulative number of tables copied over the log's n days. A table copied on
    day d (zero-based) adds a step function whose fitted slope is 6 d (n - d) / (n (n^2 - 1)).
    Slopes are additive, so the cumulative series is never materialized.
    """
    first_copies = (
        log.filter(status.has_status_code(status.MIGRATED))
        .groupBy(*lowercase_table_key())
        .agg(F.to_date(F.min("logged_at")).alias("copied_on"))
    )
    first_day = F.to_date(F.min("logged_at"))
    last_day = F.to_date(F.max("logged_at"))
    span = log.select(
        F.struct(
            first_day.alias("start"),
            (F.datediff(last_day, first_day) + 1.0).alias("days"),
        )
    )
    day = F.datediff("copied_on", "span.start")
    days = F.col("span.days")
    step_slope = F.when(
        day > 0, 6 * day * (days - day) / (days * (days * days - 1))
    ).otherwise(0.0)
    remaining = F.col("requested") - F.col("copied")
    return (
        get_requested_tables(entries)
        .join(first_copies, TABLE_KEY, "left")
        .withColumn("span", span.scalar())
        .groupBy("db_name")
        .agg(
            F.count("*").alias("requested"),
            F.count("copied_on").alias("copied"),
            F.sum(step_slope).alias("tables_per_day"),
        )
        .withColumn(
            "days_left",
            F.when(remaining == 0, 0.0).otherwise(
                F.try_divide(remaining, "tables_per_day")
            ),
        )
    )
