"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabwright.catalog import all_jobs
from tabwright.plans.preparation import upsert_prepared_applications
from tabwright.sources.csv_files import rejected_lines
from tabwright.sources.keyed_table import KeyedTable
from tabwright.statements import load_sql_statements
from tabwright.streaming import runner
from tabwright.streaming.reviews import stream_load_review_csv, stream_monthly_ratings
from tests.odd_tables import write_part
from tests.support import assert_matches_sql, assert_rows_equal

STATEMENTS = load_sql_statements()
FEED_JOBS = [
    "stream_prepare_feed",
    "stream_missing_report",
    "stream_daily_outliers",
    "stream_level_shares",
    "upsert_prepared_applications",
]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_restart_processes_late_rows_without_refitting(
    spark, medium_dir, tmp_path, out, name
):
    job = all_jobs()[name]
    feed = pq.read_table(f"{medium_dir}/application_feed.parquet")
    loans_path = tmp_path / "applications.parquet"
    shutil.copyfile(f"{medium_dir}/applications.parquet", loans_path)
    write_part(feed, tmp_path / "application_feed.parquet", 1, 2)
    job(spark, str(tmp_path), out.root)

    pq.write_table(pq.read_table(loans_path).slice(0, 5), loans_path)
    write_part(feed, tmp_path / "application_feed.parquet", 0, 1)
    assert_matches_sql(
        job(spark, str(tmp_path), out.root), STATEMENTS[name], medium_dir
    )


def test_upsert_merges_each_file_once(spark, small_dir, tmp_path, out, monkeypatch):
    feed = pq.read_table(f"{small_dir}/application_feed.parquet")
    merged_counts = []
    shutil.copyfile(
        f"{small_dir}/applications.parquet", tmp_path / "applications.parquet"
    )
    write_part(feed[:100], tmp_path / "application_feed.parquet", 0, 1)
    upsert_prepared_applications(spark, str(tmp_path), out.root)
    files_before = set(Path(out.root).rglob("*.parquet"))

    monkeypatch.setattr(
        KeyedTable, "merge", lambda self, df: merged_counts.append(df.count())
    )
    upsert_prepared_applications(spark, str(tmp_path), out.root)
    assert not merged_counts and set(Path(out.root).rglob("*.parquet")) == files_before
    pq.write_table(feed[100:], tmp_path / "application_feed.parquet" / "new.parquet")
    upsert_prepared_applications(spark, str(tmp_path), out.root)
    assert sum(merged_counts) == len(feed) - 100


def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, medium_dir, tmp_path, out, monkeypatch
):
    reviews = pq.read_table(f"{medium_dir}/course_reviews.parquet")
    for part_index in (2, 0, 1):
        write_part(reviews, tmp_path / "course_reviews.parquet", part_index, 3)
    original_put, written_batches = KeyedTable.put, []

    def put_then_fail_on_second_batch(self, df):
        original_put(self, df)
        written_batches.append(df)
        if len(written_batches) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(KeyedTable, "put", put_then_fail_on_second_batch)
    with pytest.raises(Exception, match="stopped"):
        stream_monthly_ratings(spark, str(tmp_path), out.root)
    result_df = stream_monthly_ratings(spark, str(tmp_path), out.root)
    assert len(written_batches) == 4
    assert_matches_sql(result_df, STATEMENTS["stream_monthly_ratings"], medium_dir)


def test_review_csv_stream_appends_only_new_files(spark, small_dir, out):
    initial_rows = stream_load_review_csv(spark, small_dir, out.root).collect()
    csv_dir = Path(out.newest("course_reviews_csv"))
    header = next(csv_dir.glob("part-*")).read_text().splitlines()[0]
    # Synthetic test rows; the second has an invalid date (2023 is not a leap year).
    (csv_dir / "late.csv").write_text(f"{header}\n1,2,4.5\n3,4,5,2023-02-29\n")
    os.utime(csv_dir / "late.csv", (10**9, 10**9))

    result_df = stream_load_review_csv(spark, small_dir, out.root)
    assert_rows_equal(
        result_df, [*initial_rows, (1, 2, 4.5, None, None, None, None, None)]
    )
    late_df = spark.read.parquet(out.path("review_lines")).filter(
        "file LIKE '%late.csv'"
    )
    rejected_df = rejected_lines(late_df)
    assert_rows_equal(
        rejected_df.drop("file"), [("3,4,5,2023-02-29", "invalid_timestamp")]
    )
