"""Tests for listing, copying and rewriting file trees."""

import gzip
import hashlib
import os

import pytest
from pyarrow import fs
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.jobs.dumps import SPLIT_BYTES, export_dumps, rewrite_dump_tree
from lakeferry.jobs.trees import copy_trees, export_trees, import_trees
from lakeferry.sources import storage
from lakeferry.sources.files import repartition_by_size
from lakeferry.sources.listing import build_tree_outline, walk
from tests.support import create_df, make_tree, read_tree, to_sorted_tuples

MIGRATED_FILES = {
    "/apps/.hidden": b"h",
    "/apps/_delta_log/0.json": b"{}",
    "/apps/a b#%41:[ü]*": b"\x00\xff",
    "/apps/empty": b"",
    "/apps/packed.gz": gzip.compress(b"text"),
    "/apps/.packed.gz.crc": b"not a checksum",
    "/apps-dev/hollow/inner": None,
    "/dbfs/FileStore/" + "deep/" * 30 + "end": b"e",
    "/FileStore/large": bytes(range(256)) * 40_000,
}
EXCLUDED_FILES = {"/apps-old/x": b"1", "/filestore/x": b"2", "/dbfs/x": b"3"}


@pytest.mark.parametrize("entries_per_task", [1, 10_000])
def test_walk_lists_each_entry_once_regardless_of_task_size(
    spark, tmp_path, entries_per_task
):
    extra_files = {f"/crowd/{n % 9}/{n}": b"x" * n for n in range(120)}
    root = make_tree(tmp_path, {**MIGRATED_FILES, **extra_files})
    expected = [
        (
            (f"/{path.relative_to(root)}", None, len(os.listdir(path)))
            if path.is_dir()
            else (f"/{path.relative_to(root)}", path.stat().st_size, None)
        )
        for path in tmp_path.rglob("*")
    ]
    actual_df = walk(spark, f"file://{root}/", entries_per_task=entries_per_task)
    assert to_sorted_tuples(
        actual_df, "file_path", "size_bytes", "child_count"
    ) == sorted(expected, key=repr)


def test_outline_depth_counts_path_segments(spark, tmp_path):
    outline_df = build_tree_outline(spark, make_tree(tmp_path, {"/a/b": b"12"}))
    assert to_sorted_tuples(outline_df) == [
        ("/a", True, 1, None, 1),
        ("/a/b", False, 2, 2, None),
    ]


def test_export_and_import_via_staging_preserve_bytes(spark, tmp_path):
    source = make_tree(tmp_path / "source 100%", {**MIGRATED_FILES, **EXCLUDED_FILES})
    staging = str(tmp_path / "staging")
    destination = str(tmp_path / "destination")
    report_df = export_trees(spark, source, staging, concurrency=3)
    import_trees(spark, staging, destination)
    assert dict(to_sorted_tuples(report_df, "file_path", "outcome")) == dict.fromkeys(
        MIGRATED_FILES, "added"
    )
    assert read_tree(staging) == {
        f"/dbfs_migration{path}": content for path, content in MIGRATED_FILES.items()
    }
    assert read_tree(destination) == MIGRATED_FILES
    assert read_tree(source) == {**MIGRATED_FILES, **EXCLUDED_FILES}


def test_missing_roots_are_created_but_missing_source_is_rejected(spark, tmp_path):
    source = make_tree(tmp_path / "source", {})
    assert (
        export_trees(spark, source, str(tmp_path / "out"), ["a/", "/a/b", "/c"]).count()
        == 0
    )
    assert read_tree(tmp_path / "out") == {
        "/dbfs_migration/a": None,
        "/dbfs_migration/c": None,
    }
    with pytest.raises(FileNotFoundError):
        export_trees(spark, str(tmp_path / "mistyped"), str(tmp_path / "out"))


def test_rerun_copies_only_missing_or_changed_files(spark, tmp_path):
    large = MIGRATED_FILES["/FileStore/large"]
    source_files = {
        "/same": b"ab",
        "/new": b"n",
        "/cut": b"abc",
        "/late": large + b"x",
        "/hollow": None,
    }
    target_files = {
        "/same": b"ab",
        "/cut": b"a",
        "/late": large + b"y",
        "/cut.partial": b"a",
    }
    source = make_tree(tmp_path / "s", source_files)
    target = make_tree(tmp_path / "t", target_files)
    original_inode = os.stat(f"{target}/same").st_ino
    assert dict(
        to_sorted_tuples(copy_trees(spark, source, target), "file_path", "outcome")
    ) == {
        "/same": "kept",
        "/new": "added",
        "/hollow": "added",
        "/cut": "replaced",
        "/late": "replaced",
        "/cut.partial": "extra",
    }
    assert read_tree(target) == {**target_files, **source_files}
    assert os.stat(f"{target}/same").st_ino == original_inode
    assert set(to_sorted_tuples(copy_trees(spark, source, target), "outcome")) == {
        ("kept",),
        ("extra",),
    }


def test_failed_files_are_reported_without_aborting_copy(spark, tmp_path, caplog):
    source = make_tree(tmp_path / "s", {"/good": b"g", "/blocked": b"b"})
    os.symlink("nowhere", f"{source}/dangling")
    os.symlink(".", f"{source}/loop")
    target = make_tree(tmp_path / "t", {"/blocked/by_a_folder": b"f"})
    report_df = copy_trees(spark, source, target)
    failed_df = report_df.filter("outcome = 'failed' AND error <> ''")
    assert to_sorted_tuples(failed_df, "file_path") == [
        ("/blocked",),
        ("/dangling",),
        ("/loop",),
    ]
    assert read_tree(target) == {"/good": b"g", "/blocked/by_a_folder": b"f"}
    assert "3 files didn't reach" in caplog.text


def test_non_utf8_file_name_is_reported(spark, tmp_path):
    # The undecodable file name is synthetic test data.
    source = make_tree(
        tmp_path / "s", {"/good": b"g", os.fsdecode(b"/gr\xf6\xdfe"): b"x"}
    )
    report_df = copy_trees(spark, source, str(tmp_path / "t"))
    assert dict(to_sorted_tuples(report_df, "outcome", "error")) == {
        "added": None,
        "failed": "the name isn't UTF-8",
    }


def test_directory_listing_failure_is_reported(spark, tmp_path):
    source = make_tree(tmp_path / "s", {"/good": b"g"})
    target = str(tmp_path / "t")
    # Nest directories until the path exceeds the OS path length limit.
    dir_fd = os.open(source, os.O_RDONLY)
    for name in ["n" * 250] * 17:
        os.mkdir(name, dir_fd=dir_fd)
        parent_fd = dir_fd
        dir_fd = os.open(name, os.O_RDONLY, dir_fd=dir_fd)
        os.close(parent_fd)
    os.close(dir_fd)
    report_df = copy_trees(spark, source, target)
    assert to_sorted_tuples(report_df, "outcome", "is_folder") == [
        ("added", False),
        ("failed", True),
    ]
    with pytest.raises(SparkRuntimeException, match="name too long"):
        build_tree_outline(spark, source).collect()


def test_target_is_allowed_in_workspace_but_not_under_copied_root(spark, tmp_path):
    source = make_tree(tmp_path, {"/apps/x": b"x"})
    with pytest.raises(ValueError, match="overlap"):
        export_trees(spark, source, f"{source}/apps/staging")
    assert read_tree(source) == {"/apps/x": b"x"}
    assert export_trees(spark, source, f"{source}/mnt/bucket").count() == 1


def failing_stream(num_chunks):
    yield from [b"part"] * num_chunks
    raise OSError("the source went away")


@pytest.fixture(params=["local", "object store"])
def tree(request, tmp_path, monkeypatch):
    """Return a FileTree rooted at ``tmp_path / "top"`` with one file and a work directory."""
    root = make_tree(tmp_path / "top", {"/file": b"old", "/work": None})
    if request.param == "object store":
        bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(storage, "_LIMITED_MOVES", {"subtree"})
        monkeypatch.setattr(
            storage, "open_folder", lambda uri, settings: (bucket, "top")
        )
    return storage.FileTree(storage.TreeSpec({"": f"file:{root}"}))


@pytest.mark.parametrize("chunks", [0, 1, 3])
def test_interrupted_write_preserves_existing_file(tree, tmp_path, chunks):
    for path in ("/file", "/new"):
        with pytest.raises(OSError, match="went away"):
            tree.write(path, failing_stream(chunks), "/work")
    with pytest.raises(OSError, match="inside the tree"):
        tree.write("/../escaped", [b""], "/work")
    assert read_tree(tmp_path) == {"/top/file": b"old", "/top/work": None}


@pytest.mark.parametrize("chunks", [0, 1, 3])
def test_file_is_not_visible_until_write_completes(tree, chunks):
    def stream_and_assert_not_visible():
        yield from [b"part"] * chunks
        assert not tree.has_file("/new")

    tree.write("/new", stream_and_assert_not_visible(), "/work")
    assert b"".join(tree.chunks("/new")) == b"part" * chunks


def test_driver_moves_temp_file_when_task_move_fails(spark, tmp_path, monkeypatch):
    def open_folder_with_failing_move(uri, settings):
        class FailingMoveFileSystem(fs.LocalFileSystem):
            def move(self, *paths):
                raise OSError("the object is too large")

        return FailingMoveFileSystem(), uri.removeprefix("file:")

    monkeypatch.setattr(storage, "_LIMITED_MOVES", {"local"})
    monkeypatch.setattr(storage, "open_folder", open_folder_with_failing_move)
    files = {"/a/new": b"new", "/changed": b"after"}
    source = make_tree(tmp_path / "s", files)
    target = make_tree(tmp_path / "t", {"/changed": b""})
    assert to_sorted_tuples(copy_trees(spark, source, target), "outcome") == [
        ("added",),
        ("replaced",),
    ]
    assert read_tree(target) == files


def test_repartition_by_size_balances_skewed_file_sizes(spark):
    size = F.when(F.col("id") % 64 == 0, (10 + F.col("id") / 64) * 2**30).otherwise(
        F.col("id")
    )
    listing_df = spark.range(1024).select(
        F.col("id").cast("string").alias("file_path"),
        size.cast("long").alias("size_bytes"),
    )
    partition_stats_df = (
        repartition_by_size(listing_df, 4)
        .groupBy(F.spark_partition_id())
        .agg(F.sum("size_bytes"), F.count("*"))
    )
    _, sizes, counts = zip(*partition_stats_df.collect())
    assert len(sizes) == 4 and sum(counts) == 1024
    assert max(sizes) < 1.01 * min(sizes) and max(counts) < 1.5 * min(counts)


@pytest.mark.parametrize("ending", [b"\n", b"\r\n"])
@pytest.mark.parametrize("step", [1, 2, 5, 100])
def test_line_aligned_splits_reconstruct_file(tree, step, ending):
    text = b"\n\nab\r\nc\n" + b"long" * 9 + b"\nend"
    tree.write("/file", [text], "/work")
    splits = [
        tree.lines("/file", offset, offset + step, ending)
        for offset in range(0, len(text) + 1, step)
    ]
    assert b"".join(splits) == text
    assert all(split.endswith((ending, b"end")) for split in splits if split)


@pytest.mark.parametrize("piece_bytes", [7, SPLIT_BYTES])
def test_dump_rewrite_replaces_literal_matches_and_copies_other_files(
    spark, tmp_path, piece_bytes
):
    # The undecodable bytes are synthetic test data.
    dumps = {
        "/.old/_a.sql": "\ufeffLOCATION 'dbfs:/ü'\r\n-- LOCATION 'dbfs:/b'".encode(),
        "/b.sql": b"location 'dbfs:/a'\nLOCATION  'dbfs:/a'",
        "/.b.swp": b"LOCATION 'dbfs:/a'",
        "/latin.sql": b"LOCATION 'dbfs:/a'\nLOCATION 'dbfs:/\xf6'",
        "/empty.sql": b"",
        "/hollow": None,
    }
    source = make_tree(tmp_path / "in", dumps)
    output = str(tmp_path / "out")
    report_df = rewrite_dump_tree(spark, source, output, piece_bytes=piece_bytes)
    assert to_sorted_tuples(report_df, "file_path", "outcome", "replacements") == [
        ("/.b.swp", "skipped", 0),
        ("/.old/_a.sql", "rewritten", 2),
        ("/b.sql", "unchanged", 0),
        ("/empty.sql", "unchanged", 0),
        ("/latin.sql", "unreadable", 0),
    ]
    new_text = "\ufeffLOCATION 'newLoc:/ü'\r\n-- LOCATION 'newLoc:/b'".encode()
    assert read_tree(output) == {**dumps, "/.old/_a.sql": new_text}
    assert read_tree(source) == dumps
    rerun_report_df = rewrite_dump_tree(spark, output, str(tmp_path / "again"))
    assert rerun_report_df.filter("replacements > 0").isEmpty()
    with pytest.raises(ValueError, match="overlaps"):
        rewrite_dump_tree(spark, source, source)


def test_multiline_text_is_replaced_in_dump_larger_than_split_size(spark, tmp_path):
    source = make_tree(tmp_path / "in", {"/a": b"x\ny\n" * 9})
    output = str(tmp_path / "out")
    rewrite_dump_tree(spark, source, output, "x\ny", "z", piece_bytes=2)
    assert read_tree(output) == {"/a": b"z\n" * 9}


def test_dump_is_sorted_when_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [f"t{n}" for n in range(400)] + ["\U0001f4e6", "\uffee", "Z"]
    rows = [("core", name, f"CREATE {name}\n\n") for name in names]
    ddl_df = create_df(
        spark, schemas.CATALOG_DDLS, *rows, ("ops", "a", ""), ("void", "a", None)
    )
    report_df = export_dumps(ddl_df, str(tmp_path))
    core_dump = "".join(f"CREATE {name};\n" for name in sorted(names)).encode()
    assert read_tree(tmp_path) == {"/core.sql": core_dump, "/ops.sql": b";\n"}
    assert to_sorted_tuples(report_df)[0] == (
        "/core.sql",
        403,
        len(core_dump),
        hashlib.sha256(core_dump).hexdigest(),
    )
