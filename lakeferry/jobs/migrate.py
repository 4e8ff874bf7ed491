"""Source-side job: copy the tables listed in a manifest and log the outcome of each entry."""

from __future__ import annotations

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.functions import ddl, providers, status
from lakeferry.functions.names import CLONE_NAME_FORMAT, TABLE_KEY
from lakeferry.functions.times import timestamp_literal
from lakeferry.jobs.clone import ROWS_ONLY, clone_table
from lakeferry.jobs.pool import (
    DEFAULT_CONCURRENCY,
    format_error,
    map_in_batches,
    validate_concurrency,
)
from lakeferry.jobs.table_folders import TableLocationIndex
from lakeferry.operators.history import drop_invalidated_copies
from lakeferry.operators.manifest import (
    flag_duplicates,
    parse_entries,
    get_requested_tables,
)
from lakeferry.operators.skew import skew_safe_join
from lakeferry.operators.table_checks import find_copy_mismatch
from lakeferry.operators.table_copy import copy_table
from lakeferry.operators.table_files import transfer_table
from lakeferry.plans.dry_run import enclosing_targets, with_clone_sharers
from lakeferry.plans.next_runs import with_done_flag
from lakeferry.scratch import checkpoint
from lakeferry.sources import hadoop
from lakeferry.sources.catalog import Catalog, TableDescription
from lakeferry.sources.datasets import create_local_df
from lakeferry.sources.manifest import read_manifest
from lakeferry.sources.tables import read_table
from lakeferry.sources.tracking_log import TrackingLog, log_time

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CopyRules:
    """Options that control how each table is copied.

    Without ``overwrite``, a non-empty target is rejected. Parquet and CSV tables are copied file
    by file where possible; ``rewrite`` always rewrites their rows instead, which compacts small
    files. With ``verify``, a copy succeeds only if its rows match the source when read back.
    """

    overwrite: bool = True
    rewrite: bool = False
    verify: bool = False


@dataclass(frozen=True)
class MigrationSummary:
    """Counts of the manifest entries ``handled`` and the tables ``migrated`` in a run."""

    migrated: int
    handled: int

    def __str__(self) -> str:
        return f"migrated {self.migrated} out of {self.handled} tables"


def plan_requests(entries: DataFrame, log_records: DataFrame) -> DataFrame:
    """Build one request per manifest entry, setting ``refusal`` if the entry fails validation.

    ``is_done`` is true if ``log_records`` show a copy at the same target that is still valid.
    ``namesakes`` lists the requested tables whose clone names would collide.
    """
    parsed = parse_entries(entries)
    enclosing = enclosing_targets(parsed).withColumn("encloses", F.lit(True))
    collisions = with_clone_sharers(get_requested_tables(entries)).filter(
        F.col("table_count") > 1
    )
    colliding_tables = F.collect_list(F.struct(*TABLE_KEY)).over(
        Window.partitionBy("clone_name")
    )
    requests = skew_safe_join(flag_duplicates(parsed), enclosing, ["target"])
    requests = skew_safe_join(
        requests, collisions.withColumn("namesakes", colliding_tables), TABLE_KEY
    )
    rejection_reason = (
        F.when(F.isnull("target"), "the manifest gives no target location")
        .when(F.col("repeated_table"), "the manifest lists this table more than once")
        .when(F.col("repeated_target"), "the manifest lists this target more than once")
        .when(F.col("encloses"), "another entry's target lies inside this one")
    )
    target = F.nullif("new_location", F.lit("")).alias("target_location")
    return with_done_flag(requests, drop_invalidated_copies(log_records)).select(
        *TABLE_KEY, target, rejection_reason.alias("refusal"), "is_done", "namesakes"
    )


def read_copy(catalog: Catalog, database: str, table: str, location: str) -> DataFrame:
    """Read a table's copy at ``location`` using the source table's schema and options."""
    source = catalog.stored_table(database, table, catalog.describe(database, table))
    folder = catalog.mounts.resolve(location)
    return read_table(catalog.spark, folder, source.layout, source.rows.schema).rows


def _is_cloned(catalog: Catalog, name: tuple[str, str]) -> bool:
    provider = (
        catalog.describe(*name).detail("Provider") if catalog.has_table(*name) else None
    )
    return providers.route_of(provider) == providers.DELTA


def _get_rejection_reason(
    log: TrackingLog,
    rules: CopyRules,
    sources: TableLocationIndex,
    request: Row,
    description: TableDescription,
) -> str | None:
    """Return the reason to reject a copy request for an existing table, or None if it is valid."""
    if description.detail("Type") == "VIEW":
        return "a view has no data to copy"
    if providers.route_of(description.detail("Provider")) == providers.UNKNOWN:
        return status.UNKNOWN_PROVIDER
    if request.refusal:
        return request.refusal
    target_path = log.catalog.mounts.resolve(request.target_location)
    if hadoop.trees_overlap(log.catalog.spark, target_path, log.folder):
        return "the target overlaps the tracking log"
    table_key = request.db_name, request.table_name
    clone_key = log.database.lower(), CLONE_NAME_FORMAT % table_key
    for overlapping_table in sources.overlapping(target_path):
        if overlapping_table != clone_key:
            return f"the target overlaps the source table {'.'.join(overlapping_table)}"
    cloned_tables = [
        table for table in request.namesakes or () if _is_cloned(log.catalog, table)
    ]
    if len(cloned_tables) > 1 and table_key in cloned_tables:
        return f"another table's clone is also named {clone_key[1]}"
    if not (rules.overwrite or hadoop.is_empty(log.catalog.spark, target_path)):
        return "the target isn't empty"
    return None


def _copy_table(
    log: TrackingLog, rules: CopyRules, request: Row, description: TableDescription
) -> str | None:
    """Copy one table and return its clone name, or None if no clone was made. Raises on failure."""
    catalog = log.catalog
    table_key = (request.db_name, request.table_name)
    if providers.route_of(description.detail("Provider")) == providers.DELTA:
        method = clone_table(
            catalog, *table_key, description, log.database, request.target_location
        )
        return None if method == ROWS_ONLY else CLONE_NAME_FORMAT % table_key
    copy_func = copy_table if rules.rewrite else transfer_table
    copy_func(
        catalog.stored_table(*table_key, description),
        catalog.mounts.resolve(request.target_location),
    )
    return None


def _verify_copy(catalog: Catalog, request: Row) -> None:
    table_key = request.db_name, request.table_name
    copy_df = read_copy(catalog, *table_key, request.target_location)
    if mismatch := find_copy_mismatch(catalog.table(*table_key), copy_df):
        raise ValueError(mismatch)


def _process_request(
    log: TrackingLog, rules: CopyRules, sources: TableLocationIndex, request: Row
) -> dict:
    """Process one request and return its outcome, with the unmodified source DDL as ``ddl``."""
    catalog = log.catalog
    table_key = (request.db_name, request.table_name)
    catalog.spark.sparkContext.setJobDescription(
        f"copy {request.db_name}.{request.table_name}"
    )
    outcome = request.asDict()
    try:
        if None in table_key:
            raise ValueError("the manifest name isn't of the form database.table")
        if not catalog.has_table(*table_key):
            raise ValueError("the table cannot be found in the source catalog")
        description = catalog.describe(*table_key)
        provider = description.detail("Provider")
        outcome["table_type_at_source"] = description.detail("Type")
        outcome["table_provider"] = provider and provider.lower()
        if rejection_reason := _get_rejection_reason(
            log, rules, sources, request, description
        ):
            raise ValueError(rejection_reason)
        source_ddl = catalog.definition(*table_key, description)
        outcome["cloned_table_name_at_source"] = _copy_table(
            log, rules, request, description
        )
        if rules.verify:
            _verify_copy(catalog, request)
        outcome.update(
            ddl=source_ddl, status_code=status.MIGRATED, reason=status.SUCCESS
        )
    except Exception as error:
        outcome.update(status_code=status.UNMIGRATED, reason=format_error(error))
        logger.info("didn't migrate %s.%s: %s", *table_key, outcome["reason"])
    return {**outcome, "logged_at": log_time()}


def migrate_requests(
    log: TrackingLog,
    requests: DataFrame,
    concurrency: int = DEFAULT_CONCURRENCY,
    rules: CopyRules = CopyRules(),
) -> MigrationSummary:
    """Execute planned requests against the log's catalog, appending outcomes batch by batch."""
    spark = log.catalog.spark
    script = ddl.build_destination_script(
        *map(F.col, ("ddl", *TABLE_KEY, "target_location"))
    )
    process = functools.partial(
        _process_request, log, rules, TableLocationIndex(log.catalog, concurrency)
    )
    migrated = handled = 0
    for batch in map_in_batches(
        spark, process, requests.toLocalIterator(), concurrency
    ):
        outcomes = create_local_df(spark, batch, schemas.TRACKING_LOG)
        log.append(outcomes.withColumn("ddl", script).coalesce(1))
        handled += len(batch)
        migrated += sum(outcome["status_code"] == status.MIGRATED for outcome in batch)
        logger.info("%s so far", MigrationSummary(migrated, handled))
    return MigrationSummary(migrated, handled)


def _build_invalidation_records(requests: DataFrame) -> DataFrame:
    """Build log records that invalidate the earlier copies of ``requests``."""
    records = requests.select(
        *TABLE_KEY,
        "target_location",
        F.lit(status.UNMIGRATED).alias("status_code"),
        F.lit("a new copy has been started").alias("reason"),
        timestamp_literal(log_time()).alias("logged_at"),
    )
    empty_log = create_local_df(requests.sparkSession, [], schemas.TRACKING_LOG)
    return empty_log.unionByName(records, allowMissingColumns=True)


def migrate_tables(
    catalog: Catalog,
    manifest_path: str,
    log_database: str,
    log_table: str,
    log_location: str,
    concurrency: int = DEFAULT_CONCURRENCY,
    *,
    rules: CopyRules = CopyRules(),
    resume: bool = True,
) -> MigrationSummary:
    """Copy each table in the manifest to its new location and log its destination script.

    Every entry gets a log record, and failures are isolated per table. With ``resume``, tables
    already logged as copied to their target are skipped, and an unlogged partial copy is fully
    overwritten. Without it, previously copied tables are first logged as not migrated, so an
    interrupted run never leaves a partially written target marked as valid. A target that equals,
    contains or is nested in the location of any table in the catalog is rejected.
    """
    validate_concurrency(concurrency)
    log = TrackingLog(catalog, log_database, log_table, log_location)
    entries = read_manifest(catalog.spark, manifest_path)
    requests = checkpoint(plan_requests(entries, log.records()))
    if resume:
        requests = requests.filter(~F.col("is_done"))
    else:
        log.append(_build_invalidation_records(requests.filter("is_done")))
    summary = migrate_requests(log, requests, concurrency, rules)
    logger.info("%s; see %s", summary, catalog.name(log_database, log_table))
    return summary
