"""Temporary tables stored in the checkpoint directory for the lifetime of the application."""

import uuid

from pyspark.sql import DataFrame

from tabwright.session import (
    WIDE_PROJECTION_SETTINGS,
    default_settings,
    get_checkpoint_dir,
)
from tabwright.sources import folders


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet, so that it is computed once and survives executor loss.

    Unlike a checkpoint, it is compressed, supports column pruning and gives the optimiser accurate
    size statistics. Each call writes to a new directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    with default_settings(spark, WIDE_PROJECTION_SETTINGS):
        df.write.parquet(scratch_dir)
    folders.remove_at_exit(spark, scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)
