"""Read, write, compare and copy the files listed in a DataFrame.

Each operation records failures in an ``error`` column instead of raising, so one bad file doesn't
block the others, and skips rows that already have an error. Writes are idempotent and a file is
renamed to its final path only once complete, which makes every task safe to retry.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.scratch import checkpoint
from lakeferry.sources import hadoop
from lakeferry.sources.datasets import create_local_df
from lakeferry.sources.storage import TreeSpec, FileTree
from lakeferry.sources.tasks import format_error, map_rows

BYTES_PER_TASK = 1 << 30
FILES_PER_TASK = 5_000
SPLIT_BYTES = 16 << 20
RANKED_FILES_PER_TASK = 32
WORK_FOLDER_LABEL = "_lakeferry"
_PART_FILES_SCHEMA = (
    "file_path string, part bigint, piece string, fragments bigint, size_bytes bigint"
)


def repartition_by_size(listing: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Repartition files so each task gets roughly equal bytes, regardless of folder layout.

    The largest files are ranked by size and assigned in snake order; the rest are small enough to
    hash partition. Defaults to one task per core, or more if needed to keep tasks short.
    """
    file_count, total_bytes = listing.agg(F.count("*"), F.sum("size_bytes")).first()
    if num_tasks is None:
        min_tasks = math.ceil(
            max(file_count / FILES_PER_TASK, (total_bytes or 0) / BYTES_PER_TASK)
        )
        cores = listing.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(min(max(min_tasks, cores), file_count), 1)
    # At most RANKED_FILES_PER_TASK files per task can be this large, bounding their window partition.
    is_large = F.col("size_bytes") > (total_bytes or 0) / (
        num_tasks * RANKED_FILES_PER_TASK
    )
    bucket = F.when(is_large, num_tasks).otherwise(
        F.pmod(F.hash(*listing.columns), F.lit(num_tasks))
    )
    size_window = Window.partitionBy("lot").orderBy(
        F.desc("size_bytes"), *listing.columns
    )
    slot = (F.row_number().over(size_window) - 1) % (2 * num_tasks)
    task_id = F.when(F.col("lot") < num_tasks, F.col("lot")).otherwise(
        F.least(slot, 2 * num_tasks - 1 - slot)
    )
    assigned_df = listing.withColumn("lot", bucket).withColumn("task", task_id)
    return assigned_df.repartitionById(num_tasks, "task").select(listing.columns)


def _map_files(
    df: DataFrame,
    func: Callable[..., dict | None],
    roots: Sequence[str | TreeSpec],
    adds: Sequence[str] = (),
    drops: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(row, *trees)`` for each row and add the columns it returns."""
    specs = [hadoop.resolve_tree_spec(df.sparkSession, root) for root in roots]
    retained_fields = [
        field for field in df.schema if field.name not in (*drops, "error")
    ]
    added_fields = StructType.fromDDL(", ".join([*adds, "error string"])).fields

    def process_partition(partition: Iterator[dict]) -> Iterator[dict]:
        trees = [FileTree(spec) for spec in specs]
        for row in partition:
            if row.get("error") is None:
                try:
                    row.update(func(row, *trees) or {})
                except OSError as error:
                    row["error"] = format_error(error)
            yield row

    return map_rows(df, process_partition, StructType(retained_fields + added_fields))


def filter_existing_files(listing: DataFrame, root: str | TreeSpec) -> DataFrame:
    """Return the rows of ``listing`` whose file still exists, including rows with an error."""
    spec = hadoop.resolve_tree_spec(listing.sparkSession, root)

    def filter_partition(rows: Iterator[dict]) -> Iterator[dict]:
        tree = FileTree(spec)
        return (row for row in rows if tree.has_file(row["file_path"]))

    return map_rows(listing, filter_partition, listing.schema)


def read_files(listing: DataFrame, root: str | TreeSpec) -> DataFrame:
    """Add each file's contents as a binary ``body`` column."""

    def read_file(row: dict, tree: FileTree) -> dict | None:
        return (
            None
            if row.get("is_folder")
            else {"body": b"".join(tree.chunks(row["file_path"]))}
        )

    return _map_files(listing, read_file, [root], adds=["body binary"])


def read_file_splits(
    listing: DataFrame,
    root: str | TreeSpec,
    split_bytes: int = SPLIT_BYTES,
    ending: bytes = b"\n",
) -> DataFrame:
    """Read files in parallel as splits of about ``split_bytes``, cut after the delimiter ``ending``.

    Each split has its file's row plus a ``body``, and an ``offset`` that orders it within the file.
    """

    def read_split(row: dict, tree: FileTree) -> dict:
        start = row["offset"]
        return {
            "body": tree.lines(row["file_path"], start, start + split_bytes, ending)
        }

    offsets = F.sequence(
        F.lit(0), F.coalesce("size_bytes", F.lit(0)), F.lit(split_bytes)
    )
    splits_df = listing.withColumn("offset", F.explode(offsets))
    splits_df = splits_df.withColumn(
        "size_bytes", F.least("size_bytes", F.lit(split_bytes))
    )
    return _map_files(
        repartition_by_size(splits_df),
        read_split,
        [root],
        adds=["body binary"],
        drops=["size_bytes"],
    )


def digest_files(listing: DataFrame, root: str | TreeSpec) -> DataFrame:
    """Stream each file to compute its ``size_bytes`` and ``sha256`` columns."""

    def digest_file(row: dict, tree: FileTree) -> dict | None:
        if row.get("is_folder"):
            return None
        hasher, size = hashlib.sha256(), 0
        for chunk in tree.chunks(row["file_path"]):
            hasher.update(chunk)
            size += len(chunk)
        return {"size_bytes": size, "sha256": hasher.hexdigest()}

    added_columns = ["size_bytes bigint", "sha256 string"]
    return _map_files(
        listing.drop("size_bytes"), digest_file, [root], adds=added_columns
    )


def compare_files(
    pairs_df: DataFrame, source: str | TreeSpec, target: str | TreeSpec
) -> DataFrame:
    """Compute ``same_bytes`` for rows where ``same_size`` is true, stopping at the first mismatch."""

    def compare_contents(row: dict, *trees: FileTree) -> dict | None:
        if not row["same_size"]:
            return None
        chunk_pairs = itertools.zip_longest(
            *(tree.chunks(row["file_path"]) for tree in trees)
        )
        return {
            "same_bytes": all(
                source_chunk == target_chunk
                for source_chunk, target_chunk in chunk_pairs
            )
        }

    return _map_files(
        pairs_df, compare_contents, [source, target], adds=["same_bytes boolean"]
    )


def _create_work_folder(df: DataFrame, target: TreeSpec) -> hadoop.TempFolder:
    return hadoop.TempFolder(
        df.sparkSession, target.locate(), WORK_FOLDER_LABEL, target.parts.values()
    )


def _commit_temp_files(written_df: DataFrame, target: TreeSpec) -> DataFrame:
    """Use Spark's connector to commit the completed temp files that tasks could not rename."""
    spark, failures = written_df.sparkSession, []
    for path, temp_path in (
        written_df.select("file_path", "draft").dropna().coalesce(1).toLocalIterator()
    ):
        try:
            hadoop.move_file(spark, target.locate(temp_path), target.locate(path))
        except Py4JJavaError as error:
            failures.append(
                {"draft": temp_path, "refusal": error.java_exception.toString()}
            )
    if not failures:
        return written_df
    failures_df = create_local_df(spark, failures, "draft string, refusal string")
    joined_df = written_df.join(failures_df, "draft", "left")
    return joined_df.withColumn("error", F.coalesce("error", "refusal")).select(
        written_df.columns
    )


def _write_entries(
    df: DataFrame,
    target: str | TreeSpec,
    get_chunks: Callable[..., Iterable[bytes]],
    *sources: str | TreeSpec,
) -> DataFrame:
    """Eagerly write ``get_chunks(row, *source_trees)`` to each file and create each folder."""
    target = hadoop.resolve_tree_spec(df.sparkSession, target)
    with _create_work_folder(df, target) as work_folder:
        temp_folder = f"/{work_folder.name}"

        def write_entry(
            row: dict, tree: FileTree, *source_trees: FileTree
        ) -> dict | None:
            if row.get("is_folder"):
                return tree.make_folder(row["file_path"])
            return {
                "draft": tree.write(
                    row["file_path"], get_chunks(row, *source_trees), temp_folder
                )
            }

        written_df = _map_files(
            df, write_entry, [target, *sources], ["draft string"], drops=["body"]
        )
        written_df = checkpoint(written_df)
        if FileTree(target).may_leave_drafts():
            written_df = _commit_temp_files(written_df, target)
        return written_df.drop("draft")


def write_files(df: DataFrame, target: str | TreeSpec) -> DataFrame:
    """Write each row's ``body`` to its ``file_path`` and return the rows without ``body``."""
    return _write_entries(df, target, lambda row: [row["body"] or b""])


def copy_files(
    listing: DataFrame, source: str | TreeSpec, target: str | TreeSpec
) -> DataFrame:
    """Stream each listed file from ``source`` to the same path in ``target``; return the rows."""
    return _write_entries(
        listing, target, lambda row, tree: tree.chunks(row["file_path"]), source
    )


def _write_part_files(
    place: TreeSpec, drafts: str, fragments: Iterator[dict]
) -> Iterator[dict]:
    """Write a task's sorted fragments to the temp folder ``drafts``, one part per output file."""
    tree = FileTree(place)

    def stream_and_count(group: Iterator[dict], totals: Counter) -> Iterator[bytes]:
        for fragment in group:
            totals.update(fragments=1, size_bytes=len(fragment["body"]))
            yield fragment["body"]

    for (path, part), group in itertools.groupby(
        fragments, itemgetter("file_path", "part")
    ):
        part_path, totals = f"{drafts}/{uuid.uuid4().hex}.piece", Counter()
        part_path = (
            tree.write(part_path, stream_and_count(group, totals), drafts) or part_path
        )
        yield {"file_path": path, "part": part, "piece": part_path, **totals}


def assemble_files(
    fragments: DataFrame, sort_column: str, target: str | TreeSpec
) -> DataFrame:
    """Write one file per ``file_path``, concatenating ``body`` values in ``sort_column`` order.

    Fragments are range partitioned, so a large file is spread across tasks. Returns each file's
    ``fragment_count`` and ``size_bytes``.
    """
    partitioned_df = fragments.repartitionByRange("file_path", sort_column)
    partitioned_df = partitioned_df.sortWithinPartitions("file_path", sort_column)
    return concatenate_parts(
        partitioned_df.withColumn("part", F.spark_partition_id()), target
    )


def concatenate_parts(fragments: DataFrame, target: str | TreeSpec) -> DataFrame:
    """Like :func:`assemble_files`, for fragments already in contiguous groups numbered by ``part``.

    Each task writes its own part files, so a single task only has to concatenate them.
    """

    def read_parts(row: dict, tree: FileTree) -> Iterator[bytes]:
        return itertools.chain.from_iterable(map(tree.chunks, row["pieces"]))

    spark = fragments.sparkSession
    target = hadoop.resolve_tree_spec(spark, target)
    with _create_work_folder(fragments, target) as work_folder:
        write_parts = functools.partial(
            _write_part_files, target, f"/{work_folder.name}"
        )
        # Each output file has one part file per part, which bounds the size of collect_list.
        files_df = (
            checkpoint(map_rows(fragments, write_parts, _PART_FILES_SCHEMA))
            .repartition(spark.sparkContext.defaultParallelism, "file_path")
            .groupBy("file_path")
            .agg(
                F.sum("fragments").alias("fragment_count"),
                F.sum("size_bytes").alias("size_bytes"),
                F.sort_array(F.collect_list(F.struct("part", "piece"))).piece.alias(
                    "pieces"
                ),
            )
        )
        return _write_entries(files_df, target, read_parts, target).drop("pieces")
