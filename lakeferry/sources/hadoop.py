"""Filesystem operations that Spark has no API for, run through its Hadoop connectors."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from lakeferry.functions.paths import folders_overlap
from lakeferry.sources.connectors import SETTINGS_PATTERN
from lakeferry.sources.mounts import Mounts
from lakeferry.sources.storage import TreeSpec


def _get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration, including session settings changed at runtime."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` as Spark does, using the default filesystem if it has no scheme.

    If the session can't open the filesystem, the path is only normalized so it can still be compared.
    """
    try:
        filesystem, hadoop_path = _resolve_filesystem(spark, path)
    except Py4JJavaError:
        return _to_hadoop_path(spark, path).toString()
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_tree_spec(
    spark: SparkSession, root: str | TreeSpec, mounts: Mounts = Mounts()
) -> TreeSpec:
    """Return the spec for the tree at ``root``, with its nested mounts and connector settings."""
    if isinstance(root, TreeSpec):
        return root
    mount_uris = {
        prefix: qualify_path(spark, folder)
        for prefix, folder in mounts.parts(root).items()
    }
    if all(folder.startswith("file:") for folder in mount_uris.values()):
        return TreeSpec(mount_uris)
    return TreeSpec(
        mount_uris, dict(_get_hadoop_conf(spark).getValByRegex(SETTINGS_PATTERN))
    )


def resolve_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified ``path``, or its parent folder if it is a file."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    folder = hadoop_path.getParent() if filesystem.isFile(hadoop_path) else hadoop_path
    return filesystem.makeQualified(folder).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def is_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or an empty folder."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return not (
        filesystem.exists(hadoop_path)
        and filesystem.listStatusIterator(hadoop_path).hasNext()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parent folders if they don't exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the child names of a small metadata folder, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def trees_overlap(
    spark: SparkSession, first: str | TreeSpec, second: str | TreeSpec
) -> bool:
    """Return whether a storage folder of either tree equals or is nested in one of the other's."""
    folders = (
        resolve_tree_spec(spark, root).parts.values() for root in (first, second)
    )
    return any(itertools.starmap(folders_overlap, itertools.product(*folders)))


def has_default_partition_locations(
    spark: SparkSession, database: str, table: str, columns: Sequence[str], root: str
) -> bool:
    """Return whether every registered partition is at its default location under ``root``.

    Queries the catalog directly, because SQL needs one statement per partition location.
    """
    catalyst = spark._jvm.org.apache.spark.sql.catalyst
    identifier = catalyst.TableIdentifier(table, spark._jvm.scala.Some(database))
    catalog = spark._jsparkSession.sessionState().catalog()
    partitions = catalog.listPartitions(
        identifier, spark._jvm.scala.Option.empty()
    ).iterator()
    get_default_path = catalyst.catalog.ExternalCatalogUtils.generatePartitionPath
    keys = spark._jvm.PythonUtils.toSeq(list(columns))
    table_path = _to_hadoop_path(spark, root)
    while partitions.hasNext():
        partition = partitions.next()
        if _to_hadoop_path(spark, partition.location()) != get_default_path(
            partition.spec(), keys, table_path
        ):
            return False
    return True


def move_file(spark: SparkSession, temp_path: str, final_path: str) -> None:
    """Rename a completed file to ``final_path`` using Spark's connectors, which have no size limit."""
    filesystem, hadoop_path = _resolve_filesystem(spark, temp_path)
    fs_package = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    options[0] = fs_package.Options.Rename.OVERWRITE
    context = fs_package.FileContext.getFileContext(
        filesystem.getUri(), _get_hadoop_conf(spark)
    )
    context.rename(hadoop_path, _to_hadoop_path(spark, final_path), options)


class TempFolder:
    """A temporary folder whose unique random name makes it safe to delete.

    Tasks may create a folder with the same name under each of ``extra_parents``.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        prefix: str,
        extra_parents: Iterable[str] = (),
    ):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark
        self._paths = {
            self.path,
            *(f"{folder.rstrip('/')}/{self.name}" for folder in extra_parents),
        }
        make_folder(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the temporary folder under each parent."""
        for path in self._paths:
            filesystem, hadoop_path = _resolve_filesystem(self._spark, path)
            filesystem.delete(hadoop_path, True)

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *error) -> None:
        self.remove()
