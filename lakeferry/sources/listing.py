"""List a file tree on the executors, including hidden entries, empty files and empty folders."""

from __future__ import annotations

import functools
import math
from collections import deque
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.paths import slash_count
from lakeferry.scratch import checkpoint, collect_aggregates
from lakeferry.sources import hadoop
from lakeferry.sources.datasets import create_local_df
from lakeferry.sources.storage import TreeSpec, FileTree
from lakeferry.sources.tasks import format_error, map_rows, enforce_no_errors

LISTING_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz, "
    "child_count bigint, error string"
)
MAX_ENTRIES_PER_TASK = 1_000_000
FOLDERS_PER_TASK = 100
FILES_PER_TASK = 100_000
# Paths that table readers skip: hidden names other than partition folders, and incomplete uploads.
_NON_DATA_PATH_PATTERN = r"/\.|/_[^/=]*+(/|\z)|\._COPYING_\z"


def _scan_entries(
    top: TreeSpec, budget: int, entries: Iterator[dict]
) -> Iterator[dict]:
    """Stat each input file and recursively list each input folder.

    After ``budget`` entries, the task only records paths: remaining folders are returned without
    ``child_count``, and remaining files without ``size_bytes`` if it would need an extra request.
    """
    tree = FileTree(top)

    def stat_file(path: str) -> dict:
        try:
            return tree.entry(path)._asdict()
        except OSError as error:
            return {"file_path": path, "is_folder": False, "error": format_error(error)}

    def scan_folder(folder: str, queue: deque[str]) -> Iterator[dict]:
        nonlocal budget
        summary = {"file_path": folder, "is_folder": True, "child_count": 0}
        try:
            for entry in tree.children(folder):
                summary["child_count"] += 1
                budget -= 1
                path = entry.file_path.encode(errors="backslashreplace").decode()
                if path != entry.file_path:
                    yield {
                        **entry._asdict(),
                        "file_path": path,
                        "error": "the name isn't UTF-8",
                    }
                elif budget <= 0 or entry.size_bytes is not None:
                    yield entry._asdict()
                elif entry.is_folder:
                    queue.append(path)
                else:
                    yield stat_file(path)
        except OSError as error:
            summary["error"] = format_error(error)
        yield summary

    for row in entries:
        if not row["is_folder"]:
            yield stat_file(row["file_path"])
            continue
        queue = deque()
        yield from scan_folder(row["file_path"], queue)
        while queue and budget > 0:
            yield from scan_folder(queue.popleft(), queue)
        yield from ({"file_path": folder, "is_folder": True} for folder in queue)


def _create_seed_entries(
    spark: SparkSession, paths: Sequence[str], is_folder: bool = True
) -> DataFrame:
    rows = [{"file_path": path, "is_folder": is_folder} for path in paths]
    return create_local_df(spark, rows, "file_path string, is_folder boolean")


def _repartition_pending(pending_df: DataFrame) -> DataFrame:
    counts = collect_aggregates(
        pending_df,
        folders=F.count_if("is_folder"),
        files=F.count_if(~F.col("is_folder")),
    )
    num_tasks = math.ceil(
        counts.folders / FOLDERS_PER_TASK + counts.files / FILES_PER_TASK
    )
    cores = pending_df.sparkSession.sparkContext.defaultParallelism
    return pending_df.repartition(max(num_tasks, cores), "file_path")


def normalize_roots(roots: Sequence[str]) -> list[str]:
    """Return distinct roots with a leading slash and no trailing slash, dropping nested roots."""
    normalized = sorted({("/" + root.strip("/")).rstrip("/") for root in roots})
    return [
        root
        for root in normalized
        if not any(root.startswith(f"{other}/") for other in normalized)
    ]


def _run_listing_pass(entries: DataFrame, top: TreeSpec, budget: int) -> DataFrame:
    return checkpoint(
        map_rows(entries, functools.partial(_scan_entries, top, budget), LISTING_SCHEMA)
    )


def list_folder(spark: SparkSession, folder: str | TreeSpec) -> DataFrame:
    """List the files directly in ``folder``, with the same schema as :func:`walk`."""
    spec = hadoop.resolve_tree_spec(spark, folder)
    files_df = enforce_no_errors(
        _run_listing_pass(_create_seed_entries(spark, [""]), spec, 0)
    ).filter(~F.col("is_folder"))
    return _run_listing_pass(_repartition_pending(files_df), spec, 0)


def walk(
    spark: SparkSession,
    top: str | TreeSpec,
    roots: Sequence[str] = ("",),
    entries_per_task: int = 10_000,
) -> DataFrame:
    """Recursively list the files and folders under the ``roots`` of ``top``, skipping missing roots.

    Paths are relative to ``top`` and start with a slash. Unreadable entries have an ``error``.
    Each task scans until it has found ``entries_per_task`` entries, then returns the folders it
    didn't list and the files it didn't stat, which the next pass redistributes across the cluster.
    A subtree of any size is therefore listed in parallel, and the number of passes depends on the
    tree's size rather than its depth.
    """
    top = hadoop.resolve_tree_spec(spark, top)
    existing_roots = list(filter(FileTree(top).has_folder, normalize_roots(roots)))
    if not existing_roots:
        return create_local_df(spark, [], LISTING_SCHEMA)
    is_pending = F.isnull("child_count") & F.isnull("size_bytes") & F.isnull("error")
    frontier_df = _create_seed_entries(spark, existing_roots)
    completed_dfs = []
    while True:
        scanned_df = _run_listing_pass(frontier_df, top, entries_per_task)
        completed_dfs.append(scanned_df.filter(~is_pending))
        pending_df = scanned_df.filter(is_pending).select("file_path", "is_folder")
        if pending_df.isEmpty():
            is_readable_root = F.col("file_path").isin(existing_roots) & F.isnull(
                "error"
            )
            return functools.reduce(DataFrame.union, completed_dfs).filter(
                ~is_readable_root
            )
        frontier_df = _repartition_pending(pending_df)
        entries_per_task = min(4 * entries_per_task, MAX_ENTRIES_PER_TASK)


def leaves(listing: DataFrame) -> DataFrame:
    """Filter a listing to files, empty folders and errors; their paths imply the other folders."""
    is_empty = F.col("child_count") == 0
    return listing.filter(~F.col("is_folder") | is_empty | F.col("error").isNotNull())


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """List the files a reader would load from a table folder or single file, plus any errors."""
    folder = hadoop.resolve_folder(spark, location)
    if file_path := hadoop.qualify_path(spark, location).removeprefix(folder):
        return _run_listing_pass(
            _create_seed_entries(spark, [file_path], is_folder=False),
            hadoop.resolve_tree_spec(spark, folder),
            0,
        )
    listing = walk(spark, folder).filter(~F.col("is_folder") | F.isnotnull("error"))
    return listing.filter(~F.col("file_path").rlike(_NON_DATA_PATH_PATTERN))


def build_tree_outline(spark: SparkSession, top: str | TreeSpec) -> DataFrame:
    """List every file and folder under ``top`` with its depth and its size or child count."""
    depth = slash_count(F.col("file_path")).alias("depth")
    listing = enforce_no_errors(walk(spark, top))
    return listing.select("file_path", "is_folder", depth, "size_bytes", "child_count")
