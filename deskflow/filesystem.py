"""Filesystem operations that Spark's readers and writers do not provide. None deletes data."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it is missing."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, directory)
    entries = hadoop_fs.listStatus(hadoop_path) if hadoop_fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    hadoop_fs, source = _get_hadoop_fs_and_path(spark, path)
    _, target = _get_hadoop_fs_and_path(spark, new_path)
    if hadoop_fs.exists(target) or not hadoop_fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a plain absolute path if it is local, else as a fully qualified URL."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString().removeprefix("file:")


def resolve_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """Resolve ``path`` as Spark would, into a store URI for ``open_filesystem`` and a path in it."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri()
    scheme = _ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
    store = f"{scheme}://{uri.getAuthority() or ''}/"
    _, root = fs.FileSystem.from_uri(store)
    return store, root.rstrip("/") + uri.getPath()


def open_filesystem(store: str) -> fs.FileSystem:
    """Return the Arrow filesystem for a store URI. Needs no session, so it works on executors."""
    return fs.FileSystem.from_uri(store)[0]


@contextmanager
def whole_file(filesystem: fs.FileSystem, location: str) -> Iterator[NativeFile]:
    """Write to a temporary file, then rename it, so a failed task never exposes a partial file."""
    temp_path = posixpath.join(posixpath.dirname(location), f".{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, location)
