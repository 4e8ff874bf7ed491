"""Migrate external tables of any format via their files and DDL dumps, with no manifest or log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import ddl, status
from lakeferry.functions.names import TABLE_KEY
from lakeferry.jobs.dumps import export_dumps, rewrite_dump_tree
from lakeferry.jobs.inventory import describe_catalog
from lakeferry.jobs.pool import DEFAULT_CONCURRENCY, run_concurrently, store_results
from lakeferry.jobs.register import ScriptRunner, prepare_scripts
from lakeferry.jobs.trees import FAILED, copy_trees, require_folder
from lakeferry.operators.dumps import parse_dump_definitions
from lakeferry.operators.skew import skew_safe_join
from lakeferry.scratch import materialize
from lakeferry.sources import hadoop
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.files import read_file_splits
from lakeferry.sources.listing import walk
from lakeferry.sources.tasks import require_success

RESTORED, NO_LOCATION = "restored", "no_location"
_REASONS_SCHEMA = "db_name string, table_name string, reason string"


def restore_tables(
    catalog: Catalog, dump_folder: str, concurrency: int = DEFAULT_CONCURRENCY
) -> DataFrame:
    """Run each table DDL under ``dump_folder`` that has a location, and recover its partitions.

    Returns each table's ``outcome`` (``restored``, ``no_location`` or ``failed``), ``reason`` and,
    if restored, ``new_location``. A file or definition that can't be read or parsed produces a
    failed row with no table name. Failures are isolated per table, and the job is idempotent.
    """
    spark = catalog.spark
    runner = ScriptRunner(catalog)
    tree_spec = require_folder(spark, dump_folder, catalog.mounts.for_files())
    files = walk(spark, tree_spec).filter(~F.col("is_folder") | F.isnotnull("error"))
    definitions = materialize(
        parse_dump_definitions(read_file_splits(files, tree_spec, ending=b";\n"))
    )
    script = ddl.build_destination_script(*map(F.col, ("ddl", *TABLE_KEY, "location")))
    scripts = prepare_scripts(
        definitions.filter(F.isnotnull("location")).withColumn("ddl", script)
    )
    results = store_results(
        spark, runner.outcome, scripts.toLocalIterator(), _REASONS_SCHEMA, concurrency
    )
    reason = F.coalesce("reason", "flaw")
    is_restored = reason == status.SUCCESS
    outcome = (
        F.when(is_restored, RESTORED)
        .when(reason.isNull(), NO_LOCATION)
        .otherwise(FAILED)
    )
    return skew_safe_join(definitions, results, TABLE_KEY).select(
        *TABLE_KEY,
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.when(is_restored, F.col("location")).alias("new_location"),
    )


def migrate_via_dumps(
    source: Catalog,
    destination: Catalog,
    old_prefix: str,
    new_prefix: str,
    roots: Sequence[str],
    work_folder: str,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Copy ``roots`` to new storage and restore the tables under them from DDL dumps.

    The prefixes are URIs such as ``dbfs:/``. ``work_folder`` holds the source DDL in ``dumps`` and
    the updated DDL in ``rewritten``. The destination reads only ``rewritten`` and the copied data.
    """
    spark = source.spark
    mounts = source.mounts.for_files()
    dump_path, rewritten_path = (
        f"{work_folder.rstrip('/')}/{name}" for name in ("dumps", "rewritten")
    )

    def copy_storage() -> None:
        require_success(copy_trees(spark, old_prefix, new_prefix, roots, mounts=mounts))

    def export_and_rewrite_ddl() -> None:
        definitions, _ = describe_catalog(source, concurrency=concurrency)
        export_dumps(
            definitions, hadoop.resolve_tree_spec(spark, dump_path, mounts)
        ).count()
        clauses = (f"LOCATION '{prefix}" for prefix in (old_prefix, new_prefix))
        require_success(
            rewrite_dump_tree(spark, dump_path, rewritten_path, *clauses, mounts=mounts)
        )

    run_concurrently(spark, copy_storage, export_and_rewrite_ddl)
    return restore_tables(destination, rewritten_path, concurrency)
