"""String operations on storage paths. Paths are case-sensitive and are not URL-decoded.

These run once per file in a listing, so they slice by byte offset and avoid regular expressions.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bucket URI scheme, the root of bucket mounts, and the URI scheme of workspace storage.
BUCKET_SCHEME = "s3a://"
MOUNT_FOLDER = "/mnt/"
WORKSPACE_SCHEME = "dbfs:"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Equivalent URI schemes: s3, s3a and s3n, and abfs and wasb with or without TLS.
_SCHEME_ALIAS = re.compile(r"\A(s3|abfs|wasb)[ans]?(?=:)")


def strip_trailing_slashes(path: Column) -> Column:
    """Strip trailing slashes so that folder paths compare consistently."""
    return F.when(path.endswith("/"), F.rtrim(path, F.lit("/"))).otherwise(path)


def slash_count(path: Column) -> Column:
    """Count the slashes in ``path``."""
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))


def file_name(path: Column) -> Column:
    """Return the text after the last slash."""
    return F.substring_index(path, "/", -1)


def byte_prefix(path: Column, length: Column) -> Column:
    """Return the first ``length`` bytes of ``path`` as a string."""
    return F.left(path.cast("binary"), length).cast("string")


def parent_folder(path: Column) -> Column:
    """Return the text before the last slash, or null if there is no slash."""
    length = F.octet_length(path) - F.octet_length(file_name(path)) - 1
    return F.when(path.contains("/"), byte_prefix(path, length))


def path_relative_to(path: Column, folder: Column) -> Column:
    """Strip the ``folder`` prefix from a ``path`` under it, keeping the leading slash."""
    return F.substr(path.cast("binary"), F.octet_length(folder) + 1).cast("string")


def has_hidden_name(path: Column) -> Column:
    """Return whether any path segment starts with a dot or underscore, which table readers skip."""
    return (
        path.startswith(".")
        | path.startswith("_")
        | path.contains("/.")
        | path.contains("/_")
    )


def is_under_folders(path: Column, folders: Sequence[str]) -> Column:
    """Return whether ``path`` is under any of ``folders``, matching whole path segments."""
    conditions = (path.startswith(folder.rstrip("/") + "/") for folder in folders)
    return functools.reduce(operator.or_, conditions, F.lit(False))


def normalize_folder(folder: str) -> str:
    """Normalize a qualified folder's scheme and trailing slash for prefix matching."""
    return _SCHEME_ALIAS.sub(r"\1", folder).rstrip("/") + "/"


def folders_overlap(first: str, second: str) -> bool:
    """Return whether two qualified folders are equal or one contains the other."""
    first_prefix = normalize_folder(first)
    second_prefix = normalize_folder(second)
    return first_prefix.startswith(second_prefix) or second_prefix.startswith(
        first_prefix
    )


def find_enclosing_folder(path: str, folders: Iterable[str]) -> str | None:
    """Return the longest of ``folders`` (no trailing slashes) that equals or contains ``path``."""
    matches = (folder for folder in folders if f"{path}/".startswith(f"{folder}/"))
    return max(matches, key=len, default=None)


def rebase_path(path: Column, old_prefix: str, new_prefix: str) -> Column:
    """Replace ``old_prefix``, which ``path`` must start with, with ``new_prefix``."""
    return F.concat(F.lit(new_prefix), path_relative_to(path, F.lit(old_prefix)))


def storage_root(path: Column) -> Column:
    """Extract the scheme and first segment, such as ``s3a://bucket``; null without a scheme."""
    return F.nullif(F.regexp_extract(path, r"\A[A-Za-z0-9]+:/+[^/]*", 0), F.lit(""))


def storage_area(path: Column) -> Column:
    """Return the mount point for a path in a mounted bucket, otherwise its :func:`storage_root`."""
    mount = F.regexp_extract(path, rf"\A{WORKSPACE_SCHEME}{MOUNT_FOLDER}[^/]*", 0)
    return F.when(mount != "", mount).otherwise(storage_root(path))


def mount_path(location: Column) -> Column:
    """Convert a bucket ``location`` to the mount path that the source workspace writes to."""
    return F.replace(location, F.lit(BUCKET_SCHEME), F.lit(MOUNT_FOLDER))


def canonical_location(location: Column) -> Column:
    """Normalize a location so that its bucket URI and mount URI compare equal."""
    mounted = rebase_path(location, BUCKET_SCHEME, WORKSPACE_SCHEME + MOUNT_FOLDER)
    normalized = F.when(location.startswith(BUCKET_SCHEME), mounted).otherwise(location)
    return strip_trailing_slashes(normalized)


def partition_value(written: Column) -> Column:
    """Decode ``%XX`` escapes in a partition value once; return null for Hive's null partition."""

    def decode_segment(segment: Column) -> Column:
        character = F.char(F.conv(F.substring(segment, 2, 2), 16, 10).cast("int"))
        suffix = F.substr(segment, F.lit(4))
        return F.when(
            segment.rlike(rf"\A{_PERCENT_ESCAPE}"), F.concat(character, suffix)
        ).otherwise(segment)

    segments = F.split(written, f"(?={_PERCENT_ESCAPE})")
    return F.when(
        written != NULL_PARTITION,
        F.array_join(F.transform(segments, decode_segment), ""),
    )
