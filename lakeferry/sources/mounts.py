"""Resolve workspace URIs to storage paths."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from lakeferry.functions.paths import (
    BUCKET_SCHEME,
    MOUNT_FOLDER,
    WORKSPACE_SCHEME,
    find_enclosing_folder,
)

MOUNTED_BUCKETS = {BUCKET_SCHEME: MOUNT_FOLDER}


def normalize_address(uri: str) -> str:
    """Strip trailing slashes from ``uri`` and add the workspace scheme if it has none."""
    return (uri if re.match(r"\w+:", uri) else WORKSPACE_SCHEME + uri).rstrip("/")


@dataclass(frozen=True)
class Mounts:
    """A workspace's rules for resolving locations in manifests, scripts and commands.

    First, each substring in ``replacements`` is replaced wherever it occurs, as in
    ``MOUNTED_BUCKETS``. ``points`` then maps URIs of any scheme to folders, as in
    ``{"dbfs:/": "/dbfs"}``, using a case-sensitive longest-prefix match on whole path segments.
    If ``root`` is set, unmatched locations resolve under that folder.
    """

    replacements: Mapping[str, str] = field(default_factory=dict)
    root: str | None = None
    points: Mapping[str, str] = field(default_factory=dict)

    def _folders(self) -> dict[str, str]:
        return {
            normalize_address(mount_point): folder.rstrip("/")
            for mount_point, folder in self.points.items()
        }

    def _replaced(self, location: str) -> str:
        for old, new in self.replacements.items():
            location = location.replace(old, new)
        return location

    def resolve(self, location: str) -> str:
        """Return the storage path used to read and write ``location``."""
        location, folders = self._replaced(location), self._folders()
        uri = normalize_address(location)
        if mount_point := find_enclosing_folder(uri, folders):
            return folders[mount_point] + uri.removeprefix(mount_point) or "/"
        if self.root is None:
            return location
        segments = [
            segment
            for segment in re.sub(r"\A(\w+):", r"\1", location).split("/")
            if segment
        ]
        if not segments or ".." in segments:
            raise ValueError(f"{location!r} has no place below {self.root}")
        return "/".join([self.root.rstrip("/"), *segments])

    def parts(self, location: str) -> dict[str, str]:
        """Return the storage folders of ``location`` and its nested mounts, keyed by relative path."""
        base_uri = normalize_address(self._replaced(location))
        nested_mounts = {
            mount_point.removeprefix(base_uri): folder
            for mount_point, folder in self._folders().items()
            if mount_point.startswith(f"{base_uri}/")
        }
        return {"": self.resolve(location), **nested_mounts}

    def for_files(self) -> Mounts:
        """Return a copy without ``root``, for folders that the caller specifies explicitly."""
        return Mounts(self.replacements, None, self.points)
