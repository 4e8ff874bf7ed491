"""Snapshot a live workspace into the Parquet inventory tables used by plans and reports."""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.functions.names import TABLE_KEY
from lakeferry.jobs.pool import DEFAULT_CONCURRENCY, format_error, store_results
from lakeferry.jobs.trees import require_folder
from lakeferry.operators.trees import STAGING_FOLDER, WORKSPACE_ROOTS
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.datasets import dataset_path, create_local_df
from lakeferry.sources.files import read_files, repartition_by_size
from lakeferry.sources.listing import leaves, walk
from lakeferry.sources.manifest import read_manifest
from lakeferry.sources.mounts import Mounts
from lakeferry.sources.tasks import get_first_failure, enforce_no_errors
from lakeferry.sources.tracking_log import OutcomeLog, TrackingLog

logger = logging.getLogger(__name__)

_DESCRIBE_SCHEMA = (
    f"{schemas.CATALOG_DDLS}, "
    "lines array<struct<col_name: string, data_type: string, comment: string>>"
)


def describe_catalog(
    catalog: Catalog,
    databases: Sequence[str] | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> tuple[DataFrame, DataFrame]:
    """Return the DDL and DESCRIBE output of all tables and views, or only those in ``databases``.

    A table whose DDL can't be retrieved still gets a row, with a null ``ddl``.
    """

    def fetch_metadata(table_key: tuple[str, str]) -> dict:
        row = dict(zip(TABLE_KEY, table_key))
        try:
            description = catalog.describe(*table_key)
            row["lines"] = [line.asDict() for line in description.lines]
            row["ddl"] = catalog.definition(*table_key, description)
        except Exception as error:
            logger.warning("can't print %s.%s: %s", *table_key, format_error(error))
        return row

    table_keys = catalog.table_names(databases)
    tables = store_results(
        catalog.spark, fetch_metadata, table_keys, _DESCRIBE_SCHEMA, concurrency
    )
    describe_rows = tables.select(*TABLE_KEY, F.posexplode("lines")).select(
        *TABLE_KEY, F.col("pos").cast("bigint"), "col.*"
    )
    return tables.drop("lines"), describe_rows.toDF(
        *schemas.column_names(schemas.DESCRIBE_ROWS)
    )


def list_storage(
    spark: SparkSession, folders: Sequence[str], mounts: Mounts = Mounts()
) -> DataFrame:
    """List all files under ``folders``. Paths keep the given prefix, not the resolved mount."""
    listings = [create_local_df(spark, [], schemas.WAREHOUSE_LISTING)]
    for folder in folders:
        listing = walk(spark, require_folder(spark, folder, mounts))
        if failure := get_first_failure(listing):
            raise OSError(f"can't list all of {folder}, such as {failure}")
        files = listing.filter(~F.col("is_folder"))
        path = F.concat(F.lit(folder.rstrip("/")), "file_path")
        listings.append(files.select(path, "size_bytes", "modified_at"))
    return functools.reduce(DataFrame.union, listings)


def read_tree_contents(
    catalog: Catalog, base_path: str, roots: Sequence[str] = ("/",)
) -> DataFrame:
    """Read the files under ``roots`` as bytes and list the empty folders. For small files only."""
    tree_spec = require_folder(catalog.spark, base_path, catalog.mounts.for_files())
    contents = read_files(
        repartition_by_size(leaves(walk(catalog.spark, tree_spec, roots))), tree_spec
    )
    return enforce_no_errors(contents).select(schemas.column_names(schemas.FILE_ROWS))


def write_inventory(
    catalog: Catalog,
    data_dir: str,
    databases: Sequence[str] | None = None,
    storage_folders: Sequence[str] = (),
    manifest_path: str | None = None,
    log: TrackingLog | None = None,
    concurrency: int = DEFAULT_CONCURRENCY,
    *,
    workspace_folder: str | None = None,
    staging_folder: str | None = None,
    dump_folder: str | None = None,
) -> list[str]:
    """Write an inventory to the new folder ``data_dir`` and return the names of its tables.

    Catalog metadata is always included. Each optional input adds its own tables.
    """
    spark = catalog.spark
    definitions, describe_rows = describe_catalog(catalog, databases, concurrency)
    tables = {
        "catalog_ddls": definitions,
        "describe_rows": describe_rows,
        "warehouse_listing": list_storage(
            spark, storage_folders, catalog.mounts.for_files()
        ),
    }
    if manifest_path:
        entry_id = F.monotonically_increasing_id().alias("entry_id")
        tables["manifest_entries"] = read_manifest(spark, manifest_path).select(
            entry_id, "*"
        )
    if log:
        tables["tracking_log"] = log.records()
        tables["bootstrap_outcomes"] = OutcomeLog.leftovers(log)
    if workspace_folder:
        tables["source_files"] = read_tree_contents(
            catalog, workspace_folder, WORKSPACE_ROOTS
        )
    if staging_folder:
        tables["staged_files"] = read_tree_contents(
            catalog, staging_folder, [STAGING_FOLDER]
        )
    if dump_folder:
        dumps = read_tree_contents(catalog, dump_folder).filter(~F.col("is_folder"))
        tables["ddl_dumps"] = dumps.select(schemas.column_names(schemas.DDL_DUMPS))
    for name, df in tables.items():
        df.write.parquet(dataset_path(data_dir, name))
    return list(tables)
