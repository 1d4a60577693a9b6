import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabwright.__main__ import main
from tabwright.operators.steps import Preparation
from tabwright.plans.full_run import PREPARATION_JOBS, full_preparation_run
from tabwright.sources.tables import load_table
from tabwright.sources.workspace import Workspace
from tests.odd_tables import write_minimal_tables
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def finished(spark, small_dir, tmp_path_factory) -> Workspace:
    out = Workspace(spark, str(tmp_path_factory.mktemp("run")))
    main(["prepare", "--input", small_dir, "--output", out.root])
    return out


def details(workspace: Workspace, job_name: str) -> Workspace:
    return Workspace(workspace.spark, workspace.path("details", job_name))


def test_rerun_reports_same_tables_without_rewriting(spark, small_dir, finished):
    shapes = full_preparation_run(spark, small_dir, finished.root).collect()
    assert [row.job for row in shapes] == [job.__name__ for job in PREPARATION_JOBS]
    for job, n_rows, n_columns in shapes:
        (version_dir,) = finished.versions(job)
        assert pq.read_table(version_dir).shape == (n_rows, n_columns) and n_rows > 0


def test_capping_writes_outlier_reports_and_preserves_string_columns(
    spark, small_dir, finished
):
    out = details(finished, "cap_passenger_outliers")
    string_cols = ["passenger_id", "full_name", "cabin"]
    assert all(row.has_outliers for row in out.read("outliers_before").collect())
    assert not any(row.has_outliers for row in out.read("outliers_after").collect())
    raw_df = load_table(spark, small_dir, "passengers")
    assert_rows_equal(
        out.read("capped_passengers").select(string_cols),
        raw_df.select(string_cols).collect(),
    )


def test_saved_encoder_decodes_binary_encoded_output(spark, small_dir, finished):
    out = details(finished, "encode_binary_columns")
    (encoder,) = Preparation.load(out, "binary_labels").steps
    decoded_df = encoder.inverse_transform(out.read("binary_encoded_applications"))
    assert_rows_equal(
        decoded_df, load_table(spark, small_dir, "applications").collect()
    )


def test_rerun_skips_completed_jobs_unless_input_changes(
    spark, small_dir, tmp_path, out
):
    calls = []

    def steady(spark, data_dir):
        calls.append("steady")
        return load_table(spark, data_dir, "gems")

    def shaky(spark, data_dir):
        calls.append("shaky")
        value_expr = (
            "string(raise_error('stopped'))" if calls.count("shaky") == 1 else "'done'"
        )
        return spark.range(2).selectExpr(f"{value_expr} AS text")

    def run_pipeline():
        return full_preparation_run(
            spark, str(tmp_path), out.root, jobs=[steady, shaky]
        )

    write_minimal_tables(small_dir, tmp_path, rows=4, blank=False)
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert out.has("steady") and not out.has("shaky")
    assert_rows_equal(run_pipeline(), [("steady", 4, 11), ("shaky", 2, 1)])
    assert calls.count("steady") == 1

    write_minimal_tables(small_dir, tmp_path, rows=9, blank=False)
    assert_rows_equal(run_pipeline(), [("steady", 9, 11), ("shaky", 2, 1)])


def test_invalid_inputs_are_reported_before_any_job_runs(
    spark, small_dir, tmp_path, out
):
    gems = pd.read_parquet(f"{small_dir}/gems.parquet")
    gems.drop(columns="cut").astype({"carat": str}).to_parquet(
        tmp_path / "gems.parquet"
    )
    error_pattern = (
        "passengers is absent.*gems.carat should be double but is string.*gems.cut"
    )
    with pytest.raises(ValueError, match=error_pattern):
        full_preparation_run(spark, str(tmp_path), out.root)
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_jobs(small_dir, out, capsys):
    main(["list"])
    assert "first_rows: Preview" in capsys.readouterr().out
    main(["run", "first_rows", "--input", small_dir, "--output", out.root])
    assert out.read("first_rows").count() == 5
