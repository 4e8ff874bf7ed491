"""Tests for workspace path resolution, mounts and session storage configuration."""

import pytest
from lakeferry.jobs.trees import export_trees, import_trees
from lakeferry.sources import hadoop
from lakeferry.sources.connectors import open_folder, resolve_s3_options
from lakeferry.sources.mounts import MOUNTED_BUCKETS, Mounts
from tests.support import make_tree


@pytest.mark.parametrize(
    ("address", "folder"),
    [
        ("dbfs:/", "/root"),
        ("/a/b/", "/root/a/b"),
        ("dbfs:/mnt/stage/a %41", "/bucket/a %41"),
        ("s3a://stage/a", "/bucket/a"),
        ("/mnt/stage2", "/root/mnt/stage2"),
        ("/mnt/Stage", "/root/mnt/Stage"),
        ("gs://other/a", "gs://other/a"),
    ],
)
def test_resolves_longest_mount_prefix_on_path_segment_boundaries(address, folder):
    mount_points = {"dbfs:/": "/root/", "/mnt/stage": "/bucket"}
    assert Mounts(MOUNTED_BUCKETS, points=mount_points).resolve(address) == folder


def test_target_mounted_under_copied_root_is_rejected(spark, tmp_path):
    root = make_tree(tmp_path / "root", {"/apps/a": b"a"})
    bucket = str(tmp_path / "bucket")
    mounts = Mounts(points={"dbfs:/": root, "/apps/out": bucket, "s3a://stage": bucket})
    with pytest.raises(ValueError, match="overlaps"):
        export_trees(spark, "dbfs:/", "s3a://stage", mounts=mounts)


def test_tasks_open_storage_with_session_config(spark):
    # The credentials and endpoint are dummy test values.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.stage.access.key": "own",
        "fs.s3a.secret.key": "not-a-secret",
        "fs.s3a.endpoint": "storage.invalid:9000",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.azure.account.key.lake.blob.core.windows.net": "bm90LWEta2V5",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    tree_spec = hadoop.resolve_tree_spec(
        session, "/mnt/stage/a b", Mounts(points={"/mnt/stage": "s3a://stage"})
    )
    assert resolve_s3_options("stage", tree_spec.settings) == {
        "access_key": "own",
        "secret_key": "not-a-secret",
        "endpoint_override": "storage.invalid:9000",
        "region": "eu-west-1",
        "scheme": "http",
    }
    assert "not-a-secret" not in repr(tree_spec)
    opened_folders = [
        open_folder(uri, tree_spec.settings)
        for uri in (tree_spec.locate(), "wasbs://files@lake.blob.core.windows.net/a/")
    ]
    assert [(filesystem.type_name, path) for filesystem, path in opened_folders] == [
        ("s3", "stage/a b"),
        ("abfs", "files/a"),
    ]
