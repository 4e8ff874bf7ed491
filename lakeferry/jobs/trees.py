"""Copy directory trees byte for byte from source to staging, and from staging to destination."""

from __future__ import annotations

import functools
import itertools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.jobs.pool import validate_concurrency, run_concurrently
from lakeferry.operators.trees import STAGING_FOLDER, WORKSPACE_ROOTS, join_listings
from lakeferry.scratch import checkpoint
from lakeferry.sources import hadoop
from lakeferry.sources.files import compare_files, copy_files, repartition_by_size
from lakeferry.sources.listing import leaves, normalize_roots, walk
from lakeferry.sources.mounts import Mounts
from lakeferry.sources.storage import TreeSpec, FileTree
from lakeferry.sources.tasks import get_first_failure

logger = logging.getLogger(__name__)

ADDED = "added"
REPLACED = "replaced"
KEPT = "kept"
EXTRA = "extra"
FAILED = "failed"


def require_folder(
    spark: SparkSession, folder: str, mounts: Mounts = Mounts()
) -> TreeSpec:
    """Resolve an input folder, raising if it is missing so a typo isn't treated as empty input."""
    tree_spec = hadoop.resolve_tree_spec(spark, folder, mounts)
    if not FileTree(tree_spec).has_folder(""):
        raise FileNotFoundError(f"there is no folder {folder}")
    return tree_spec


def require_disjoint_paths(
    spark: SparkSession, source: TreeSpec, target: TreeSpec, roots: Sequence[str]
) -> None:
    """Raise ``ValueError`` if any source root overlaps any target root."""
    for source_root, target_root in itertools.product(roots, repeat=2):
        if hadoop.trees_overlap(
            spark, source.below(source_root), target.below(target_root)
        ):
            raise ValueError(
                f"{source.locate(source_root)} overlaps the target {target.locate(target_root)}"
            )


def mark_failures(report: DataFrame, source: str, target: str) -> DataFrame:
    """Add the source ``address``, mark rows with an ``error`` as ``failed``, and warn about them."""
    has_error = F.col("error").isNotNull()
    report = report.withColumn(
        "address", F.concat(F.lit(source.rstrip("/")), "file_path")
    )
    if first_failure := get_first_failure(
        report.withColumn("file_path", F.col("address"))
    ):
        failure_count = report.filter(has_error).count()
        logger.warning(
            "%d files didn't reach %s, such as %s", failure_count, target, first_failure
        )
    return report.withColumn(
        "outcome", F.when(has_error, FAILED).otherwise(F.col("outcome"))
    )


def copy_trees(
    spark: SparkSession,
    source: str,
    target: str,
    roots: Sequence[str] = ("/",),
    concurrency: int | None = None,
    mounts: Mounts = Mounts(),
) -> DataFrame:
    """Sync ``roots`` from ``source`` to ``target`` without deleting anything.

    Both paths are resolved through ``mounts``. Returns one row per file and empty folder with its
    source ``address`` and its ``outcome``: ``added``, ``replaced`` if the contents differed,
    ``kept``, ``extra`` if it exists only in the target, or ``failed`` with the ``error``.
    ``concurrency`` is the number of tasks; by default it scales with the size of the trees.
    """
    tree_specs, roots = [
        hadoop.resolve_tree_spec(spark, path, mounts) for path in (source, target)
    ], normalize_roots(roots)
    require_disjoint_paths(spark, *tree_specs, roots)
    num_tasks = None if concurrency is None else validate_concurrency(concurrency)
    listings = run_concurrently(
        spark, *(functools.partial(walk, spark, spec, roots) for spec in tree_specs)
    )
    for root in roots:
        hadoop.make_folder(spark, tree_specs[1].locate(root))
    outcome = (
        F.when(~F.col("in_source"), EXTRA)
        .when(~F.col("in_target"), ADDED)
        .when(F.col("same_bytes") | F.col("both_folders"), KEPT)
        .otherwise(REPLACED)
    )
    file_pairs = repartition_by_size(
        checkpoint(join_listings(*map(leaves, listings))), num_tasks
    )
    # Checkpoint outcomes before writing, or a retried task would report its own output as kept.
    plan = checkpoint(
        compare_files(file_pairs, *tree_specs).select(
            "file_path", "is_folder", "size_bytes", outcome.alias("outcome"), "error"
        )
    )
    needs_copy = F.col("outcome").isin(ADDED, REPLACED)
    report = copy_files(plan.filter(needs_copy), *tree_specs).unionByName(
        plan.filter(~needs_copy)
    )
    return mark_failures(report, source, target)


def export_trees(
    spark: SparkSession,
    source: str,
    staging: str,
    roots: Sequence[str] = WORKSPACE_ROOTS,
    concurrency: int | None = None,
    mounts: Mounts = Mounts(),
) -> DataFrame:
    """Copy a workspace's directory trees to the staging area, or resume an interrupted copy."""
    require_folder(spark, source, mounts)
    staged_path = staging.rstrip("/") + STAGING_FOLDER
    return copy_trees(spark, source, staged_path, roots, concurrency, mounts)


def import_trees(
    spark: SparkSession,
    staging: str,
    destination: str,
    roots: Sequence[str] = WORKSPACE_ROOTS,
    concurrency: int | None = None,
    mounts: Mounts = Mounts(),
) -> DataFrame:
    """Copy the staged directory trees to their original paths in ``destination``."""
    require_folder(spark, staging, mounts)
    staged_path = staging.rstrip("/") + STAGING_FOLDER
    return copy_trees(spark, staged_path, destination, roots, concurrency, mounts)
