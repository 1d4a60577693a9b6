"""Run streaming queries incrementally: process the available data and resume from a checkpoint.

Each query stores its checkpoint and state next to its table. Restarting a job with the same
output directory, after a failure or on a schedule, neither loses nor duplicates rows.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tabwright.session import default_settings, is_local_mode, parallelism
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.tables import load_table, table_path
from tabwright.sources.workspace import Workspace

BYTES_PER_BATCH = 8 << 30
MIN_STATE_PARTITIONS = 200
# By default, Spark ignores new files that are over a week older than the latest file it has seen.
UNBOUNDED_AGE = "36500d"
# Use RocksDB so state can exceed the heap: without a watermark, ids are never evicted.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a backlog in micro-batches of bounded size."""
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge=UNBOUNDED_AGE
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream using its existing schema; new files are picked up as new rows."""
    # File streams only accept a single file as a glob, so wrap the last character in brackets.
    path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(data_dir, name))
    schema = load_table(spark, data_dir, name).schema
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column`` with no watermark. The state store holds only the ids.

    Spark would shuffle all duplicates of an id to one task, so each Arrow batch is deduplicated
    before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


def append_to_table(
    stream: DataFrame, out: Workspace, name: str, *partition_by: str
) -> DataFrame:
    """Append new rows to a Parquet table exactly once and return the full table."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    _run_query(writer.option("path", out.path(name)), out, name)
    return out.spark.read.schema(stream.schema).parquet(out.path(name))


def for_each_batch(
    stream: DataFrame,
    out: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of new or updated rows.

    Delivery is at-least-once: the last batch may be replayed after a restart.
    """
    _run_query(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), out, name
    )


def upsert_aggregates(
    aggregates: DataFrame, out: Workspace, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation by ``key`` and return the full table."""
    table = KeyedTable(out, name, key, newest_by=["batch_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.put(batch_df.withColumn("batch_id", lit(batch_id).cast("long")))

    for_each_batch(aggregates, out, name, upsert_batch)
    if not table.exists():
        return out.spark.createDataFrame([], aggregates.schema)
    return table.read().drop("batch_id")


def _run_query(writer: DataStreamWriter, out: Workspace, name: str) -> None:
    writer = writer.option("checkpointLocation", out.path("progress", name))
    # The number of state partitions is fixed on the first run, and Spark never adjusts it.
    n_partitions = max(
        parallelism(out.spark), 1 if is_local_mode(out.spark) else MIN_STATE_PARTITIONS
    )
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(n_partitions)}
    with default_settings(out.spark, settings):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
