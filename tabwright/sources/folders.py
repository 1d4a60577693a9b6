"""File and directory helpers for any Hadoop-compatible file system."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def remove_at_exit(spark: SparkSession, directory: str) -> None:
    """Mark a temporary directory owned by this application for deletion on exit."""
    fs, path = _resolve_hadoop_path(spark, directory)
    fs.deleteOnExit(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def fingerprint(spark: SparkSession, locations: Iterable[str]) -> str:
    """Return a short hash of each location's path, modification time and size to detect changes."""
    metadata = []
    for location in locations:
        fs, path = _resolve_hadoop_path(spark, location)
        status = fs.getFileStatus(path)
        size = size_in_bytes(spark, location)
        metadata.append(
            (status.getPath().toString(), status.getModificationTime(), size)
        )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
