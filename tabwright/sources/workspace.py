"""A job's output directory of versioned tables with atomic commits.

Each write goes to a new directory ``<root>/<name>/v000001``, ``v000002`` and so on, and commits by
creating a marker file there. Readers use the latest committed version. A rerun therefore replaces
a table without deleting anything, and an interrupted write leaves the previous version readable.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.session import (
    WIDE_PROJECTION_SETTINGS,
    run_concurrently,
    default_settings,
    get_checkpoint_dir,
)
from tabwright.sources import folders

VERSION_PATTERN = re.compile(r"v(\d+)")
FINISHED_MARKER = "_FINISHED"

log = logging.getLogger(__name__)


class Workspace:
    """Versioned tables under ``root``, by default a new subdirectory of the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, *parts: str) -> str:
        """Return a path under the root directory."""
        return "/".join((self.root, *parts))

    def write(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write a new version of a Parquet table and read it back."""
        version_dir = self.publish(name, df.write.parquet, tag)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def write_partitioned(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Like ``write``, but partition the output by the column ``by``."""
        version_dir = self.publish(name, df.write.partitionBy(by).parquet)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several independent tables concurrently and read them back in order."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *writes)

    def publish(
        self, name: str, write_fn: Callable[[str], None], tag: str | None = None
    ) -> str:
        """Create the next version's directory with ``write_fn``, commit it and return its path."""
        version_dir = self._folder(name, max(self._numbers(name), default=0) + 1)
        with default_settings(self.spark, WIDE_PROJECTION_SETTINGS):
            write_fn(version_dir)
        if tag:
            folders.create_marker(self.spark, f"{version_dir}/_TAG-{tag}")
        folders.create_marker(self.spark, f"{version_dir}/{FINISHED_MARKER}")
        log.info("Wrote %s", version_dir)
        return version_dir

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a Parquet table."""
        return self.spark.read.parquet(self.newest(name))

    def newest(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        for version_dir in self.versions(name):
            return version_dir
        raise FileNotFoundError(f"No finished table {name!r} in {self.root}")

    def has(self, name: str, tag: str | None = None) -> bool:
        """Return whether a committed version exists and, if ``tag`` is given, the latest has it."""
        latest_dir = next(self.versions(name), None)
        return latest_dir is not None and (
            tag is None or self.is_tagged(latest_dir, tag)
        )

    def is_tagged(self, version_dir: str, tag: str) -> bool:
        """Return whether the given version was written with ``tag``."""
        return folders.exists(self.spark, f"{version_dir}/_TAG-{tag}")

    def versions(self, name: str) -> Iterator[str]:
        """Yield the directories of the committed versions, latest first."""
        for version in sorted(self._numbers(name), reverse=True):
            version_dir = self._folder(name, version)
            if folders.exists(self.spark, f"{version_dir}/{FINISHED_MARKER}"):
                yield version_dir

    def _numbers(self, name: str) -> list[int]:
        children = folders.list_child_names(self.spark, self.path(name))
        return [
            int(match[1]) for match in map(VERSION_PATTERN.fullmatch, children) if match
        ]

    def _folder(self, name: str, version: int) -> str:
        return self.path(name, f"v{version:06d}")
