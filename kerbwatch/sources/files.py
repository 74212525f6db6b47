"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

# Writer options that force a _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")

# Matches all names except hidden files and marker files.
_VISIBLE_GLOB = "[!_.]*"


class FileSlice(NamedTuple):
    """The byte range from offset ``start`` to the end of a file."""

    path: str
    start: int = 0


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, "_SUCCESS"))


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    return fs.globStatus(hadoop_path) or []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    return sorted(iter_names_descending(spark, folder))


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str = _VISIBLE_GLOB
) -> Iterator[str]:
    """Iterate over the names matching a glob pattern in descending order, fetching each lazily."""
    return (
        status.getPath().getName()
        for status in reversed(_glob_status(spark, folder, pattern))
    )


def contains_only(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether a path is missing or is a folder whose visible names all match a pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and not fs.getFileStatus(hadoop_path).isDirectory():
        return False
    return len(_glob_status(spark, path, _VISIBLE_GLOB)) == len(
        _glob_status(spark, path, pattern)
    )


def list_non_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the non-empty data files in a folder."""
    non_empty = (
        status
        for status in _glob_status(spark, folder, _VISIBLE_GLOB)
        if status.getLen()
    )
    return [status.getPath().toString() for status in non_empty]


def count_flat_files(spark: SparkSession, path: str) -> int:
    """Count the data files in a folder. Return 0 if the path is a file or has subfolders."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    is_flat = fs.getContentSummary(hadoop_path).getDirectoryCount() == 1
    return len(_glob_status(spark, path, _VISIBLE_GLOB)) if is_flat else 0


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a path based on its file count, total size and modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return f"{path}: absent"
    summary = fs.getContentSummary(hadoop_path)
    # Object stores have no folder modification time, so use that of the _SUCCESS marker.
    is_file = fs.getFileStatus(hadoop_path).isFile()
    statuses = (
        [fs.getFileStatus(hadoop_path)]
        if is_file
        else _glob_status(spark, path, "_SUCCESS")
    )
    mtimes = [status.getModificationTime() for status in statuses]
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, at {mtimes}"


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the Spark application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def release_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by :func:`make_temp_folder` early. No-op for any other path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


class OwnedFolder:
    """A folder that this process created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)

    def commit(self) -> None:
        """Mark the folder's table as complete by writing a ``_SUCCESS`` marker."""
        fs, marker_path = _get_fs_and_path(self.spark, join(self.path, "_SUCCESS"))
        fs.create(marker_path, True).close()

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def concatenate(
    spark: SparkSession, fragments: Iterable[bytes | FileSlice], target: str
) -> None:
    """Concatenate byte strings and file slices into one file, using buffered copies.

    The output is written to a temporary file next to the target and then renamed, so an
    interrupted write leaves the existing file intact.
    """
    fs, target_path = _get_fs_and_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    try:
        with closing(fs.create(temp_path, False)) as output:
            for fragment in fragments:
                _append(spark, fragment, output)
    except BaseException:
        fs.delete(temp_path, False)
        raise
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(target_path), rename_options
    )


def _append(spark: SparkSession, fragment: bytes | FileSlice, output: Any) -> None:
    if isinstance(fragment, bytes):
        output.write(fragment)
        return
    fs, hadoop_path = _get_fs_and_path(spark, fragment.path)
    with closing(fs.open(hadoop_path)) as source:
        source.seek(fragment.start)
        source.transferTo(output)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, such as settings or a stage record."""
    concatenate(
        spark, [json.dumps(document, indent=2, ensure_ascii=False).encode()], path
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document. Return None if it is missing or invalid (e.g. truncated)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as source:
        content = bytes(source.readAllBytes())
    try:
        return json.loads(content)
    except ValueError:
        return None
