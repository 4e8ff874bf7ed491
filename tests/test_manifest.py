"""Tests for reading and writing manifest files."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lakeferry import schemas
from lakeferry.sources.manifest import (
    read_manifest,
    read_manifest_files,
    write_manifest,
)
from tests.support import create_df, make_tree, to_sorted_tuples


def test_manifest_round_trips(spark, tmp_path):
    manifest_df = create_df(
        spark,
        schemas.MANIFEST,
        (" Sales.Orders ", 's3a://b/a,b"c\\'),
        ("d.größe", "s3a://b/it's $1"),
        ("#d.t", None),
        (None, None),
    )
    write_manifest(manifest_df, str(tmp_path / "manifest"))
    assert to_sorted_tuples(
        read_manifest(spark, str(tmp_path / "manifest"))
    ) == to_sorted_tuples(manifest_df)


def test_columns_are_resolved_by_name(spark, tmp_path):
    root = make_tree(
        tmp_path, {"m.csv": b"\xef\xbb\xbfNEWLOCATION,owner,Name\r\n/x,me,d.t\r\n"}
    )
    assert to_sorted_tuples(read_manifest(spark, f"{root}/m.csv")) == [("d.t", "/x")]


def test_manifest_missing_required_column_is_rejected(spark, tmp_path):
    root = make_tree(tmp_path, {"m.csv": b"name,location\nd.t,/x\n"})
    with pytest.raises(ValueError, match="newLocation"):
        read_manifest(spark, root)


def test_part_files_with_different_column_order_are_rejected(spark, tmp_path):
    parts = {
        "a.csv": b"name,newLocation\nd.a,/a\n",
        "b.csv": b"newLocation,name\n/b,d.b\n",
    }
    with pytest.raises(Py4JJavaError, match="header"):
        read_manifest(spark, make_tree(tmp_path, parts)).collect()


@pytest.mark.parametrize("piece_bytes", [5, 1000])
def test_each_manifest_file_is_parsed_with_its_own_header(spark, tmp_path, piece_bytes):
    # The malformed files are synthetic test data.
    manifest_files = {
        "/m/a.csv": (
            b'\xef\xbb\xbfx,"NewLocation",NAME\r\n1,"/a,""b""",c.D.t\r\n\r\n,, e.f,g\r\n2\r\n'
        ),
        "/m/_b: ü.csv": b'name,newLocation\n.t,/x\n.t,/x\n"",a"b',
        "/m/header_only.csv": b"name,newLocation\n\n",
        "/m/empty.csv": b"",
        "/m/latin.csv": b"name,newLocation\nd.gr\xf6\xdfe,/x\n",
        "/m/lacking.csv": b"name,location\nd.t,/x\n",
        "/m/late_header.csv": b"\nname,newLocation\nd.t,/x\n",
        "/m/notes.txt": b"name,newLocation\nd.t,/x\n",
        "/m/old/c.csv": b"name,newLocation\nd.t,/x\n",
        "/m/folder.csv": None,
    }
    malformed_names = ["empty", "lacking", "late_header", "latin"]
    expected = [
        ("/m/a.csv", "c", "D", '/a,"b"', True),
        ("/m/a.csv", " e", "f", None, True),
        ("/m/a.csv", None, None, None, True),
        *[("/m/_b: ü.csv", None, "t", "/x", True)] * 2,
        ("/m/_b: ü.csv", None, None, 'a"b', True),
        *[(f"/m/{name}.csv", None, None, None, False) for name in malformed_names],
    ]
    actual_df = read_manifest_files(
        spark, make_tree(tmp_path, manifest_files), "/m", piece_bytes
    )
    assert to_sorted_tuples(actual_df) == sorted(expected, key=repr)


def test_large_manifest_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    content = b"newLocation,name\n" + b"".join(
        b"/%d,d.t%d\n" % (n, n) for n in range(5000)
    )
    actual_df = read_manifest_files(
        spark, make_tree(tmp_path, {"/m.csv": content}), piece_bytes=2000
    )
    rows = actual_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(row.source_table[1:]) for row in rows) == list(range(5000))
    assert len({row.task for row in rows}) > 1
