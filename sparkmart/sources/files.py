"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Join ``base_path`` and ``segments`` with forward slashes."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Return None if it is missing or invalid, e.g. truncated by a crash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_text(spark, path, json.dumps(document, indent=2))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file, overwriting ``target`` if it exists."""
    delete_source, overwrite = False, True
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, raising ``OSError`` if ``target`` exists or the rename fails."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"{source} could not be renamed to {target}")


class ManagedDirectory:
    """A new, uniquely named directory under ``parent``. The library only cleans up these directories.

    If ``temporary`` is true, the directory is deleted automatically when the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        prefix: str = "",
        temporary: bool = False,
    ) -> None:
        self.name = f"{prefix}{uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._file_system, self._target = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._target)
        if temporary:
            self._file_system.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._target, True)
        self._file_system.cancelDeleteOnExit(self._target)
