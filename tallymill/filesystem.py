"""Utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


def _resolve_hadoop_path(
    sc: SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def matching_paths(sc: SparkContext, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob pattern."""
    escaped_dir = re.sub(r"[*?\[\]{}]", r"\\\g<0>", directory)
    filesystem, path = _resolve_hadoop_path(sc, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def exists(sc: SparkContext, location: str) -> bool:
    """Check whether a file or directory exists, without a directory listing."""
    filesystem, path = _resolve_hadoop_path(sc, location)
    return filesystem.exists(path)


def read_small_file(sc: SparkContext, location: str) -> str:
    """Read a text file written by `write_small_file`."""
    filesystem, path = _resolve_hadoop_path(sc, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(sc: SparkContext, location: str, text: str) -> None:
    """Write a new text file atomically, failing if it already exists."""
    filesystem, path = _resolve_hadoop_path(sc, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def root_depth(sc: SparkContext, location: str) -> int:
    """Return the path depth of the base directory of a file, directory or glob."""
    filesystem, path = _resolve_hadoop_path(sc, location)
    path = filesystem.makeQualified(path)
    while not path.isRoot() and not filesystem.isDirectory(path):
        path = path.getParent()
    return path.depth()


def get_size_bytes(sc: SparkContext, location: str) -> int:
    """Return the total size in bytes of a file, directory or glob, or 0 if nothing matches."""
    filesystem, path = _resolve_hadoop_path(sc, location)
    matches = filesystem.globStatus(path) or []
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength() for match in matches
    )


def first_data_file(sc: SparkContext, location: str) -> str | None:
    """Return the name of one data file Spark would read from a path or glob, or None."""
    filesystem, path = _resolve_hadoop_path(sc, location)

    def walk(status: JavaObject) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().getName()
            return
        for child in filesystem.listStatus(status.getPath()):
            if _is_visible(child.getPath().getName()):
                yield from walk(child)

    names = (
        name for status in filesystem.globStatus(path) or [] for name in walk(status)
    )
    return next(filter(_is_visible, names), None)


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def make_temporary_folder(sc: SparkContext, parent: str) -> str:
    """Create a unique subdirectory of `parent`. Only the subdirectory is deleted on Spark exit."""
    temp_dir = f"{parent.rstrip('/')}/tallymill-{uuid4().hex}"
    filesystem, path = _resolve_hadoop_path(sc, temp_dir)
    if not filesystem.mkdirs(path):
        raise OSError(f"cannot make the folder {temp_dir}")
    filesystem.deleteOnExit(path)
    return temp_dir


class TemporaryFolder:
    """A directory created by `make_temporary_folder` that can be deleted before Spark exits."""

    def __init__(self, sc: SparkContext, parent: str) -> None:
        self.location = make_temporary_folder(sc, parent)
        self._filesystem, self._made = _resolve_hadoop_path(sc, self.location)

    def remove(self) -> None:
        """Recursively delete the directory created by this instance."""
        if self._filesystem.delete(self._made, True):
            self._filesystem.cancelDeleteOnExit(self._made)
