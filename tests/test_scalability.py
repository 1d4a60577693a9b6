"""Scalability checks on query plans, job counts and memory use that small outputs cannot reveal."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tabwright import Fences, MinMaxScaler, RareMerger, classify_columns
from tabwright.operators import density
from tabwright.operators.neighbors.join import limit_duplicate_points
from tabwright.operators.outliers import outlier_summary, preview_outliers
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.tables import load_table
from tests.executed_plans import ExecutedPlans


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def measure_peak_bytes_and_rows(make_batches) -> tuple[int, int]:
    tracemalloc.start()
    try:
        row_count = sum(map(len, make_batches()))
        return tracemalloc.get_traced_memory()[1], row_count
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "fit",
    [
        lambda df, numeric_cols: Fences.fit(df, numeric_cols),
        lambda df, numeric_cols: MinMaxScaler.fit(df, numeric_cols),
        lambda df, numeric_cols: RareMerger.fit(df),
        lambda df, numeric_cols: classify_columns(df),
    ],
    ids=["fences", "scaler", "merger", "roles"],
)
def test_job_count_does_not_grow_with_column_count(spark, request, fit):
    def count_jobs(num_cols: int) -> int:
        numeric_cols = [f"n{i}" for i in range(num_cols)]
        exprs = (
            sql
            for c in numeric_cols
            for sql in (f"id % 50 AS {c}", f"string(id % 5) AS t{c}")
        )
        job_group = f"{request.node.name}-{num_cols}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        fit(spark.range(500).selectExpr(*exprs), numeric_cols)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(30) <= count_jobs(2)


def test_outlier_summary_prunes_unused_columns(spark, small_dir, capsys):
    loans_df = load_table(spark, small_dir, "applications")
    plan = get_explain_output(
        outlier_summary(loans_df, Fences({"amt_credit": [0, 1]})), capsys
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<amt_credit:double>"]


def test_window_group_limit_is_applied_before_shuffle(spark, out, capsys):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id", "id % 3 AS x", "array(id % 2) vector"
    )
    target = KeyedTable(out, "t", ["id"], ["x"])
    target.replace(df)
    target.put(df)
    preview_df = preview_outliers(df, Fences({"x": [0, 1]}), "id")
    for result_df in (limit_duplicate_points(df, 21), preview_df, target.read()):
        assert re.search(
            r"WindowGroupLimit .*Partial", get_explain_output(result_df, capsys)
        )


def test_scoring_keeps_one_copy_of_neighbor_lists_in_memory():
    n, k = 100_000, 21
    batches = [
        pa.record_batch(
            {
                "id": batch_ids,
                "home": np.zeros(len(batch_ids), "int32"),
                "ids": list((batch_ids[:, None] + np.arange(k)) % n),
                "distances": [np.arange(k, dtype=float)] * len(batch_ids),
            }
        )
        for batch_ids in np.split(np.arange(n), 20)
    ]
    peak_bytes, row_count = measure_peak_bytes_and_rows(
        lambda: density._score_within_partition(iter(batches))
    )
    assert peak_bytes < 1.5 * n * k * 16 and row_count == n


def test_plan_check_detects_cross_join_in_table_write(spark, out):
    plans = ExecutedPlans(spark)
    out.write("pairs", spark.range(3).crossJoin(spark.range(3).toDF("other")))
    assert plans.unscalable()
