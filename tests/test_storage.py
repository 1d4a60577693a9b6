from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tabwright.session import checkpoint, default_settings, get_checkpoint_dir
from tabwright.sources import keyed_table
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.workspace import Workspace
from tests.support import assert_rows_equal, table

VERSIONED_SCHEMA = "id int, at int, message int, text string"
BASE_ROWS = [(1, None, None, "base"), (2, None, None, "base"), (3, None, None, "base")]
UPSERT_BATCHES = [
    [
        (1, 5, 10, "newest"),
        (1, 4, 11, "older"),
        (1, 5, 10, "newest"),
        (4, 1, 12, "tied"),
    ],
    [(1, 3, 13, "late"), (2, None, 14, None)],
    [(4, 1, 15, "wins the tie")],
]
MERGED_ROWS = [
    UPSERT_BATCHES[0][0],
    UPSERT_BATCHES[1][1],
    BASE_ROWS[2],
    UPSERT_BATCHES[2][0],
]


def with_failing_column(df, col_name):
    return df.withColumn(col_name, raise_error("stopped").cast("string"))


def test_rerun_replaces_table_but_failed_write_does_not(spark, out):
    first_df = out.write("t", spark.range(1))
    out.write("t", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        out.write("t", with_failing_column(spark.range(3), "text"))
    assert (first_df.count(), out.read("t").count()) == (1, 2)
    assert out.write("t", spark.range(4)).count() == out.read("t").count() == 4


def test_files_without_commit_marker_are_ignored(spark, out):
    spark.range(3).write.parquet(out.path("t", "v000001"))
    assert not out.has("t")
    with pytest.raises(FileNotFoundError):
        out.read("t")


def test_default_workspace_and_checkpoints_use_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Workspace(spark).root.startswith(checkpoint_dir)
    assert Workspace(spark).root != Workspace(spark).root
    assert checkpoint(spark.range(3)).count() == 3
    assert any(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        with default_settings(spark, {unset_key: "5"}):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "5"
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    ("order", "max_change_sets"), [([0, 1, 2, 0], 16), ([2, 1, 0, 1], 1)]
)
def test_merge_result_is_independent_of_batch_order(
    spark, out, monkeypatch, order, max_change_sets
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", max_change_sets)
    target = KeyedTable(out, "t", ["id"], ["at", "message"])
    target.merge(table(spark, BASE_ROWS, VERSIONED_SCHEMA))
    for batch_index in order:
        target.merge(table(spark, UPSERT_BATCHES[batch_index], VERSIONED_SCHEMA))
    assert_rows_equal(target.read(), MERGED_ROWS)


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, out):
    target = KeyedTable(out, "t", ["id"], ["at", "message"])
    updates_df = table(spark, MERGED_ROWS, VERSIONED_SCHEMA)
    target.replace(table(spark, BASE_ROWS, VERSIONED_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        target.merge(with_failing_column(updates_df, "text"))
    assert_rows_equal(target.read(), BASE_ROWS)
    target.merge(updates_df)
    assert_rows_equal(target.read(), MERGED_ROWS)


def test_noop_merge_writes_nothing_and_small_merges_skip_compaction(
    spark, out, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 1)
    target = KeyedTable(out, "t", ["id"], ["at", "message"])
    for rows in (BASE_ROWS, *UPSERT_BATCHES[:2]):
        target.merge(table(spark, rows, VERSIONED_SCHEMA))
    files_before = set(Path(out.root).rglob("*"))
    target.merge(table(spark, UPSERT_BATCHES[0], VERSIONED_SCHEMA))
    assert set(Path(out.root).rglob("*")) == files_before
    assert len(list(target.store.versions(keyed_table.SNAPSHOT))) == 1

    monkeypatch.setattr(keyed_table, "SMALL_CHANGES_BYTES", 0)
    target.merge(table(spark, UPSERT_BATCHES[2], VERSIONED_SCHEMA))
    assert_rows_equal(target.store.read(keyed_table.SNAPSHOT), MERGED_ROWS)
