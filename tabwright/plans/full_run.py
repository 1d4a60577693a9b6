"""Run the whole preparation from input tables to written results, and resume it after a stop."""

import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans import (
    assessment,
    density,
    encoding,
    features,
    imputation,
    missing_values,
    outliers,
    profiling,
    scaling,
)
from tabwright.plans.datasets import SCHEMAS
from tabwright.session import run_concurrently
from tabwright.sources import folders
from tabwright.sources.tables import (
    load_table,
    find_schema_mismatches,
    create_small_df,
    table_path,
)
from tabwright.sources.workspace import Workspace

Job = Callable[..., DataFrame]

# Each starts from a raw table, so they can run side by side. The longest come first.
PREPARATION_JOBS: Sequence[Job] = (
    imputation.impute_passenger_ages,
    density.remove_gem_density_outliers,
    encoding.consolidate_rare_levels,
    outliers.cap_passenger_outliers,
    outliers.scan_application_outliers,
    encoding.encode_binary_columns,
    scaling.scale_and_bin_age,
    profiling.screen_high_correlations,
    encoding.one_hot_low_cardinality,
    assessment.flag_feature_tests,
    features.interaction_features,
    features.review_date_features,
    features.name_text_features,
    missing_values.missing_value_report,
    missing_values.missing_vs_target,
)

log = logging.getLogger(__name__)


def full_preparation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    jobs: Sequence[Job] = PREPARATION_JOBS,
) -> DataFrame:
    """Write one result table per job, named after it, and list the tables' shapes.

    Started again with the same folders, it skips the jobs that finished on the same input files
    and redoes the others.
    """
    validate_inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    inputs = folders.fingerprint(
        spark, (table_path(data_dir, name) for name in SCHEMAS)
    )

    def finish(job: Job) -> tuple[str, int, int]:
        if out.has(job.__name__, inputs):
            log.info("Skipping %s, which has finished", job.__name__)
        else:
            run_job(job, data_dir, out, inputs)
        table = out.read(job.__name__)
        return job.__name__, table.count(), len(table.columns)

    shapes = run_concurrently(spark, *(partial(finish, job) for job in jobs))
    return create_small_df(spark, shapes, "job string, n_rows bigint, n_columns int")


def run_job(
    job: Job, data_dir: str, out: Workspace, tag: str | None = None
) -> DataFrame:
    """Write a job's rows under its name; its other tables go to ``details/<name>``."""
    writes = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": out.path("details", job.__name__)} if writes else {}
    return out.write(job.__name__, job(out.spark, data_dir, **options), tag)


def validate_inputs(spark: SparkSession, data_dir: str) -> None:
    """Fail with every absent table, absent column and wrong type at once."""
    problems = []
    for name, schema in SCHEMAS.items():
        if folders.exists(spark, table_path(data_dir, name)):
            table = load_table(spark, data_dir, name)
            problems += [
                f"{name}.{problem}" for problem in find_schema_mismatches(table, schema)
            ]
        else:
            problems.append(f"{name} is absent")
    if problems:
        raise ValueError(
            f"The tables in {data_dir} cannot be prepared: {'; '.join(problems)}"
        )
