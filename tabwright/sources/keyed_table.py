"""A merge-on-read Parquet table that supports upserts without a full rewrite for each batch.

The table consists of a snapshot, range-partitioned by key, plus the change sets written since,
which are applied at read time. Accumulated change sets are compacted into one, and the snapshot is
rewritten only when they grow large. Every write creates a new ``Workspace`` version, so an
interrupted merge leaves the table unchanged and is safe to retry.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, struct
from pyspark.sql.types import IntegralType, StringType

from tabwright.session import checkpoint
from tabwright.sources import folders
from tabwright.sources.workspace import Workspace

SNAPSHOT = "snapshot"
# Tag for a compacted change set, which supersedes all earlier ones.
COMPACTED = "folded"
MAX_CHANGE_SETS = 16
# The snapshot is rewritten when the total size of the change sets exceeds both thresholds.
MAX_CHANGED_FRACTION = 0.25
SMALL_CHANGES_BYTES = 64 << 20
KEY_RANGES_PER_LOAD = 32


class KeyedTable:
    """A table that keeps the latest row per non-null ``key`` by ``newest_by`` (nulls are oldest)."""

    def __init__(
        self, out: Workspace, name: str, key: Sequence[str], newest_by: Sequence[str]
    ):
        self.spark = out.spark
        self.store = Workspace(out.spark, out.path(name))
        self.key = list(key)
        self.newest_by = list(newest_by)

    def exists(self) -> bool:
        """Return whether a snapshot has been written."""
        return self.store.has(SNAPSHOT)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        partitioned_df = rows.repartitionByRange(*self.key).sortWithinPartitions(
            *self.key
        )
        self.store.write(SNAPSHOT, partitioned_df)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, updating only older rows. Merges are idempotent and order-independent."""
        incoming_df = checkpoint(self._newest(batch_df))
        version = struct(*self.newest_by)
        if not self.exists():
            self.replace(incoming_df)
            return
        existing_df = (
            self.read()
            .filter(self._key_ranges(incoming_df))
            .join(incoming_df, self.key, "left_semi")
        )
        existing_df = existing_df.select(*self.key, version.alias("_held"))
        is_newer = col("_held").isNull() | (version > col("_held"))
        self.put(
            incoming_df.join(existing_df, self.key, "left")
            .filter(is_newer)
            .select(*batch_df.columns)
        )

    def put(self, rows: DataFrame) -> None:
        """Upsert rows that are known to have unique keys and to be no older than the stored rows."""
        if not self.exists():
            self.store.write(SNAPSHOT, rows)
        elif not (rows := checkpoint(rows)).isEmpty():
            snapshot_path = self.store.newest(SNAPSHOT)
            self.store.write(_changes_table_name(snapshot_path), rows)
            self._compact(snapshot_path)

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame stays valid while later batches are merged."""
        snapshot_path = self.store.newest(SNAPSHOT)
        snapshot_df = self.spark.read.parquet(snapshot_path)
        change_sets = self._change_sets(snapshot_path)
        if not change_sets:
            return snapshot_df
        changes_df = self.spark.read.schema(snapshot_df.schema).parquet(*change_sets)
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti").select(
            *snapshot_df.columns
        )
        return unchanged_df.unionByName(self._newest(changes_df))

    def _compact(self, snapshot_path: str) -> None:
        change_sets = self._change_sets(snapshot_path)
        changed_bytes = sum(
            folders.size_in_bytes(self.spark, path) for path in change_sets
        )
        threshold_bytes = MAX_CHANGED_FRACTION * folders.size_in_bytes(
            self.spark, snapshot_path
        )
        if changed_bytes > max(threshold_bytes, SMALL_CHANGES_BYTES):
            self.replace(self.read())
        elif len(change_sets) > MAX_CHANGE_SETS:
            compacted_df = self._newest(self.spark.read.parquet(*change_sets))
            self.store.write(
                _changes_table_name(snapshot_path), compacted_df, COMPACTED
            )

    def _change_sets(self, snapshot_path: str) -> list[str]:
        active_paths = []
        for path in self.store.versions(_changes_table_name(snapshot_path)):
            active_paths.append(path)
            if self.store.is_tagged(path, COMPACTED):
                break
        return active_paths

    def _key_ranges(self, rows: DataFrame) -> Column:
        """Build a range predicate that covers the keys of ``rows``, for Parquet data skipping."""
        # Other types, such as timestamps, may not round-trip through Python unchanged.
        if not isinstance(
            rows.schema[self.key[0]].dataType, (IntegralType, StringType)
        ):
            return lit(True)
        leading_key = col(self.key[0])
        partitions = rows.repartitionByRange(KEY_RANGES_PER_LOAD, leading_key).groupBy(
            spark_partition_id()
        )
        bounds = partitions.agg(F.min(leading_key), F.max(leading_key)).collect()
        return reduce(
            or_, (leading_key.between(low, high) for _, low, high in bounds), lit(False)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key.

        Spark also keeps only one row per key before the shuffle, so hot keys do not cause skew.
        """
        window = Window.partitionBy(*self.key).orderBy(*map(desc, self.newest_by))
        ranked_df = rows.withColumn("_place", row_number().over(window))
        return ranked_df.filter("_place = 1").drop("_place")


def _changes_table_name(snapshot_path: str) -> str:
    return f"changes-to-{snapshot_path.rsplit('/', 1)[1]}"
