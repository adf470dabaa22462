"""Hadoop file system operations and crash-safe path replacement.

Replacing a table deletes nothing: the previous version moves to a sibling ``_versions`` directory,
which Spark's readers ignore. This module only deletes directories created by the current process.
"""

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OWNER_MARKER = f"_made_by_{uuid.uuid4().hex}"


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(path))
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(path))

    def make_own_folder(self, path: str) -> None:
        """Create a directory with an owner marker so this process can delete it, even if moved."""
        if self.exists(path):
            raise FileExistsError(path)
        self.write_text(f"{path}/{_OWNER_MARKER}", "")

    def remove_own_folder(self, path: str) -> None:
        """Delete a directory only if this process created it with :meth:`make_own_folder`."""
        if self.exists(f"{path}/{_OWNER_MARKER}"):
            self._fs.delete(self._path(path), True)

    @contextmanager
    def temporary_folder(
        self, parent: str, keep_on_error: bool = False
    ) -> Iterator[str]:
        """Yield a temporary directory under ``parent`` and delete only that directory on exit."""
        temp_dir = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
        has_failed = True
        self.make_folder(temp_dir)
        try:
            yield temp_dir
            has_failed = False
        finally:
            if not (has_failed and keep_on_error):
                self._fs.delete(self._path(temp_dir), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, which must not already exist."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def get_versions_dir(path: str) -> str:
    """Return the directory where previous versions of ``path`` are archived."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_versions", name)


def _recover(fs: FileSystem, path: str) -> bool:
    if fs.exists(path):
        return True
    versions_dir = get_versions_dir(path)
    names = fs.children(versions_dir)
    archived_versions = [
        name.removesuffix(".old") for name in names if name.endswith(".old")
    ]
    if archived_versions and f"{archived_versions[-1]}.new" in names:
        fs.move(f"{versions_dir}/{archived_versions[-1]}.new", path)
        return True
    return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check if ``path`` exists, first completing any replacement interrupted between renames."""
    return _recover(FileSystem(spark, path), path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is moved to ``path`` when the block exits without error.

    The existing content remains readable inside the block. Partial output is never visible at
    ``path``, even on the first write.
    """
    fs = FileSystem(spark, path)
    is_replacement = _recover(fs, path)
    version_path = f"{get_versions_dir(path)}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    yield f"{version_path}.new"
    if is_replacement:
        fs.move(path, f"{version_path}.old")
    fs.move(f"{version_path}.new", path)
