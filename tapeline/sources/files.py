"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_directory(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map a directory's immediate children to their sizes in bytes. Empty if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {status.getPath().getName(): status.getLen() for status in statuses}


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of everything under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_ms, -1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


class Mark:
    """An integer stored as the name of a directory's only file, so a single rename updates it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def get(self) -> int | None:
        """Return the stored value, or None if it has never been set."""
        return max(map(int, list_directory(self.spark, self.folder)), default=None)

    def set(self, number: int) -> None:
        """Set the stored value."""
        previous = self.get()
        if previous is None:
            touch(self.spark, f"{self.folder}/{number}")
        elif previous != number:
            move(self.spark, f"{self.folder}/{previous}", f"{self.folder}/{number}")


class ScratchDirectory:
    """A temporary directory with a unique random name, which makes it safe to delete unchecked."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self, first: str | None = None) -> None:
        """Delete the directory, starting with the completion marker named ``first``, if given."""
        if first:
            self._system.delete(self._location.suffix(f"/{first}"), False)
        self._system.delete(self._location, True)
