"""Spark session utilities for configuration, checkpointing and concurrent actions."""

import sys
import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 4
# Typical Parquet row group size (a task's minimum read), and a size too small to repartition.
ROW_GROUP_BYTES = 128 << 20
SMALL_INPUT_BYTES = 1 << 19
# The JVM never JIT-compiles a method over 8,000 bytes, which makes a wide projection several times
# slower. With this limit Spark splits such a projection into smaller methods.
WIDE_PROJECTION_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(name: str = "tabwright") -> SparkSession:
    """Build a session for the CLI; the master and resources come from ``spark-submit``."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tabwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    with default_settings(df.sparkSession, WIDE_PROJECTION_SETTINGS):
        return df.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def max_skewed_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys that can each fill 10% of an average shuffle partition."""
    return 10 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to repartition but has too few row groups per core."""
    if df.isStreaming:
        return False
    cores = parallelism(df.sparkSession)
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        SMALL_INPUT_BYTES < size < cores * ROW_GROUP_BYTES / 2
        and 0 < len(df.inputFiles()) < cores / 2
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores by its first column if it is underpartitioned."""
    return (
        df.repartition(parallelism(df.sparkSession), df[0])
        if is_underpartitioned(df)
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, reference-counted across threads."""
    with _settings_lock:
        managed_keys = [
            key
            for key in defaults
            if _settings_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _settings_ref_counts[id(spark), key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[id(spark), key] -= 1
                if not _settings_ref_counts[id(spark), key]:
                    del _settings_ref_counts[id(spark), key]
                    spark.conf.unset(key)


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
