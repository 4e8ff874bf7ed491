"""Export catalog DDL to dump files and rewrite their locations to point to new storage."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.jobs.pool import run_concurrently
from lakeferry.jobs.trees import require_folder, mark_failures
from lakeferry.operators.dumps import (
    NEW_LOCATION,
    OLD_LOCATION,
    REWRITTEN,
    build_dump_fragments,
    aggregate_file_outcomes,
    rewrite_dumps,
)
from lakeferry.operators.skew import skew_safe_join
from lakeferry.scratch import materialize
from lakeferry.sources import hadoop
from lakeferry.sources.files import (
    SPLIT_BYTES,
    assemble_files,
    digest_files,
    concatenate_parts,
    read_file_splits,
    write_files,
)
from lakeferry.sources.listing import leaves, walk
from lakeferry.sources.mounts import Mounts
from lakeferry.sources.storage import TreeSpec
from lakeferry.sources.tasks import enforce_no_errors


def export_dumps(definitions: DataFrame, folder: str | TreeSpec) -> DataFrame:
    """Write one DDL script per database, ordered by table name, and return each file's metadata."""
    written_files = assemble_files(
        build_dump_fragments(definitions), "table_name", folder
    )
    return enforce_no_errors(digest_files(written_files, folder)).select(
        "file_path",
        F.col("fragment_count").alias("definition_count"),
        "size_bytes",
        "sha256",
    )


def _find_safe_delimiter(find: str) -> bytes:
    """Return a delimiter absent from ``find``, so that no match spans a split boundary."""
    return next(
        char for char in "\n;, " + string.printable + "\0" if char not in find
    ).encode()


def _rewrite_in_chunks(
    splits: DataFrame, output: TreeSpec, find: str, replacement: str
) -> DataFrame:
    """Rewrite files in two passes, since a file with any undecodable split is copied unchanged."""
    rewritten = rewrite_dumps(
        splits.withColumn("original", F.col("body")), find, replacement
    )
    file_outcomes = materialize(aggregate_file_outcomes(rewritten))
    body = F.when(F.col("outcome") == REWRITTEN, F.col("body")).otherwise(
        F.col("original")
    )
    fragments = skew_safe_join(
        rewritten.select("file_path", "offset", "body", "original"),
        file_outcomes.filter(F.isnull("error")),
        ["file_path"],
        "inner",
    ).select("file_path", F.col("offset").alias("part"), body.alias("body"))
    write_results = concatenate_parts(fragments, output).withColumnRenamed(
        "error", "write_error"
    )
    return (
        file_outcomes.join(write_results, "file_path", "left")
        .withColumn("error", F.coalesce("error", "write_error"))
        .select(file_outcomes.columns)
    )


def rewrite_dump_tree(
    spark: SparkSession,
    source: str,
    output: str,
    find: str = OLD_LOCATION,
    replacement: str = NEW_LOCATION,
    piece_bytes: int = SPLIT_BYTES,
    mounts: Mounts = Mounts(),
) -> DataFrame:
    """Copy the ``source`` tree to ``output``, replacing every ``find``; return per-file outcomes.

    The input is never modified, so an interruption or unreadable file can't leave it half rewritten.
    Files are read in splits of about ``piece_bytes``, so large files are processed in parallel.
    """
    source_tree = require_folder(spark, source, mounts)
    output_tree = hadoop.resolve_tree_spec(spark, output, mounts)
    if hadoop.trees_overlap(spark, source_tree, output_tree):
        raise ValueError(f"the output folder {output} overlaps the input {source}")
    listing = leaves(walk(spark, source_tree))
    splits = read_file_splits(
        listing.filter(~F.col("is_folder")),
        source_tree,
        piece_bytes,
        _find_safe_delimiter(find),
    )
    folders = listing.filter("is_folder").select("file_path", "is_folder", "error")
    file_outcomes, failed_folders = run_concurrently(
        spark,
        lambda: _rewrite_in_chunks(splits, output_tree, find, replacement),
        lambda: write_files(folders, output_tree).drop("is_folder").dropna(),
    )
    report = file_outcomes.unionByName(failed_folders, allowMissingColumns=True)
    return mark_failures(report, source, output)
