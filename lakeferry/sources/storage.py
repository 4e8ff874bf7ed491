"""File access from inside tasks.

Spark's file sources skip hidden entries, empty files and empty folders, and its sinks generate
their own file names, so making an exact copy of a tree requires direct file access.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from lakeferry.functions.paths import find_enclosing_folder
from lakeferry.sources.connectors import open_folder

CHUNK_BYTES = 8 << 20
_PROBE_BYTES = 64 << 10
# Filesystems where a task moves an object in a single request, which fails for large objects.
_LIMITED_MOVES = {"s3"}


@dataclass(frozen=True)
class TreeSpec:
    """The locations and settings that tasks need to access a file tree.

    ``parts`` maps the empty path to the tree's qualified root folder, and each nested mount's path
    to its qualified folder. ``settings`` holds the session's connector settings for those folders.
    """

    parts: Mapping[str, str]
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def locate(self, path: str = "") -> str:
        """Return the fully qualified URI of ``path`` in the tree."""
        mount_point = find_enclosing_folder(path, self.parts)
        subpath = path.removeprefix(mount_point)
        return (
            self.parts[mount_point].rstrip("/") + subpath
            if subpath
            else self.parts[mount_point]
        )

    def below(self, folder: str) -> TreeSpec:
        """Return the spec for the subtree rooted at ``folder``."""
        nested_mounts = {
            mount_point.removeprefix(folder): uri
            for mount_point, uri in self.parts.items()
            if mount_point.startswith(f"{folder}/")
        }
        return TreeSpec({"": self.locate(folder), **nested_mounts}, self.settings)


class FileEntry(NamedTuple):
    """A file or folder. ``modified_at`` is in microseconds since the epoch."""

    file_path: str
    is_folder: bool
    size_bytes: int | None = None
    modified_at: int | None = None


def _to_file_entry(path: str, info: fs.FileInfo) -> FileEntry:
    if info.type == fs.FileType.Directory:
        return FileEntry(path, True)
    return FileEntry(path, False, info.size, info.mtime_ns and info.mtime_ns // 1000)


class FileTree:
    """Access to the files of a :class:`TreeSpec`, using relative paths with a leading slash."""

    def __init__(self, spec: TreeSpec):
        self._place = spec
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if path[:1] not in ("", "/") or ".." in path.split("/"):
            raise OSError(f"{path!r} isn't a path inside the tree")
        mount_point = find_enclosing_folder(path, self._place.parts)
        if mount_point not in self._opened:
            self._opened[mount_point] = open_folder(
                self._place.parts[mount_point], self._place.settings
            )
        filesystem, base_path = self._opened[mount_point]
        return filesystem, base_path + path.removeprefix(mount_point) or "/"

    def _info(self, path: str) -> fs.FileInfo:
        filesystem, abs_path = self._locate(path)
        return filesystem.get_file_info(abs_path)

    def _open(self, path: str) -> pa.NativeFile:
        filesystem, abs_path = self._locate(path)
        return filesystem.open_input_file(abs_path)

    def _towards_mounts(self, folder: str) -> set[str]:
        """Return the direct children of ``folder`` that are mount points or ancestors of one."""
        nested_mounts = filter(None, self._place.below(folder).parts)
        return {
            f"{folder}/{mount_point.split('/')[1]}" for mount_point in nested_mounts
        }

    def has_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder."""
        return self._info(path).type == fs.FileType.Directory or bool(
            self._towards_mounts(path)
        )

    def has_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._info(path).is_file

    def entry(self, path: str) -> FileEntry:
        """Return the entry for the file at ``path``, with its size and modification time."""
        info = self._info(path)
        if not info.is_file:
            raise OSError(f"{path!r} is gone or isn't a regular file")
        return _to_file_entry(path, info)

    def children(self, folder: str) -> Iterator[FileEntry]:
        """Yield the direct children of ``folder``.

        Mounts shadow existing entries, and symlinks aren't followed. Files have a size and
        modification time only if the filesystem lists them at no extra cost.
        """
        mount_paths = self._towards_mounts(folder)
        yield from (FileEntry(path, True) for path in mount_paths)
        if not mount_paths or self._info(folder).type == fs.FileType.Directory:
            yield from (
                entry
                for entry in self._stored_in(folder)
                if entry.file_path not in mount_paths
            )

    def _stored_in(self, folder: str) -> Iterator[FileEntry]:
        filesystem, abs_path = self._locate(folder)
        if filesystem.type_name == "local":
            # Unlike Arrow's listing, scandir neither loads a huge folder into memory nor stats each file.
            with os.scandir(abs_path) as entries:
                for entry in entries:
                    yield FileEntry(
                        f"{folder}/{entry.name}", entry.is_dir(follow_symlinks=False)
                    )
        else:
            for info in filesystem.get_file_info(fs.FileSelector(abs_path)):
                yield _to_file_entry(f"{folder}/{info.base_name}", info)

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's bytes in chunks of ``CHUNK_BYTES``, without decompressing them."""
        with self._open(path) as stream:
            size = stream.size()
            for offset in range(0, size, CHUNK_BYTES):
                yield stream.read(min(CHUNK_BYTES, size - offset))

    def lines(self, path: str, start: int, end: int, ending: bytes = b"\n") -> bytes:
        """Read the complete lines that begin in the byte range ``[start, end)``."""
        with self._open(path) as stream:
            split_start, split_end = (
                _next_line_start(stream, offset, ending) for offset in (start, end)
            )
            return (
                stream.read_at(split_end - split_start, split_start)
                if split_end > split_start
                else b""
            )

    def make_folder(self, path: str) -> None:
        """Create ``path`` and its parent folders if they don't exist."""
        filesystem, abs_path = self._locate(path)
        filesystem.create_dir(abs_path)

    def may_leave_drafts(self) -> bool:
        """Return whether :meth:`write` may return a temp file. Nested mounts aren't opened to check."""
        return (
            len(self._place.parts) > 1
            or self._locate("")[0].type_name in _LIMITED_MOVES
        )

    def write(self, path: str, chunks: Iterable[bytes], work_folder: str) -> str | None:
        """Write a file of any size so that an interruption never leaves a partial file at ``path``.

        Data goes to a temp file in ``work_folder`` on the same mount, which is moved once complete.
        If the filesystem doesn't let a task make that move, the completed temp file's path is returned.
        """
        filesystem, final_abs_path = self._locate(path)
        temp_folder = find_enclosing_folder(path, self._place.parts) + work_folder
        if temp_folder != work_folder:
            self.make_folder(temp_folder)
        temp_path = f"{temp_folder}/{uuid.uuid4().hex}"
        _, temp_abs_path = self._locate(temp_path)
        stream = filesystem.open_output_stream(temp_abs_path, compression=None)
        is_complete = False
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
            is_complete = True
            self.make_folder(path.rpartition("/")[0])
            filesystem.move(temp_abs_path, final_abs_path)
        except OSError:
            if is_complete and filesystem.type_name in _LIMITED_MOVES:
                return temp_path
            filesystem.delete_file(temp_abs_path)
            raise
        return None


def _next_line_start(stream: pa.NativeFile, offset: int, ending: bytes) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(max(offset - len(ending), 0), stream.size(), _PROBE_BYTES):
        delimiter_index = stream.read_at(_PROBE_BYTES + len(ending), position).find(
            ending
        )
        if delimiter_index >= 0:
            return position + delimiter_index + len(ending)
    return stream.size()


def is_reachable(spec: TreeSpec) -> bool:
    """Return whether Arrow supports and can access the filesystem of ``spec``."""
    try:
        FileTree(spec).has_folder("")
    except (OSError, ValueError, pa.ArrowException):
        return False
    return True
