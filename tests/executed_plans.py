"""Inspect the test session's executed plans, including fits and writes, via the Spark event log."""

import json
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

SQL_EVENTS = "org.apache.spark.sql.execution.ui"
EXCLUDED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in ("TaskStart", "TaskEnd", "StageSubmitted", "JobStart")
    ),
    "SparkListenerJobEnd",
    f"{SQL_EVENTS}.SparkListenerSQLAdaptiveExecutionUpdate",
]


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return settings for one uncompressed log in ``log_dir`` with mostly plan and stage events."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
    }


class ExecutedPlans:
    """Tracks the query plans that start executing after this object is created."""

    # Operators that compare all pairs of rows or run row-at-a-time Python UDFs.
    UNSCALABLE = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}

    def __init__(self, spark: SparkSession):
        self._spark = spark
        (self._log,) = Path(urlparse(spark.conf.get("spark.eventLog.dir")).path).glob(
            "local-*"
        )
        self._flush()
        self._start = self._log.stat().st_size

    def operators(self) -> set[str]:
        """Return the names of all operators in the tracked plans."""
        start_events = self._events(b"SQLExecutionStart")
        return {
            name
            for event in start_events
            for name in _iter_node_names(event["sparkPlanInfo"])
        }

    def unscalable(self) -> set[str]:
        """Return the ``UNSCALABLE`` operators in the tracked plans. No job should need these."""
        return self.operators() & self.UNSCALABLE

    def shuffled_bytes(self) -> int:
        """Return the total shuffle bytes written by the tracked stages."""
        return sum(
            metric["Value"]
            for event in self._events(b"StageCompleted")
            for metric in event["Stage Info"]["Accumulables"]
            if metric["Name"] == "internal.metrics.shuffle.write.bytesWritten"
        )

    def _events(self, event_type: bytes) -> Iterator[dict]:
        self._flush()
        with self._log.open("rb") as log:
            log.seek(self._start)
            yield from (json.loads(line) for line in log if event_type in line[:100])

    def _flush(self) -> None:
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)


def _iter_node_names(node: dict) -> Iterator[str]:
    yield node["nodeName"]
    for child in node["children"]:
        yield from _iter_node_names(child)
