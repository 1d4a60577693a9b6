"""Compare rows within arbitrarily large groups in bounded-size tasks, without materializing pairs.

Each group has a left and a right side, and a row may be on both. Each side is split into blocks
of roughly equal weight. A tile pairs one left block with one right block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    when,
    xxhash64,
)

from tabwright.operators.lookup import find_skewed_keys, join_lookup
from tabwright.sources.scratch import materialize_to_parquet


def group_candidates(postings: DataFrame) -> DataFrame:
    """Group ``key`` and ``id`` postings into candidate groups, dropping single-id buckets.

    Returns ``group``, ``id`` and ``n_keys``. A group merges the buckets that have the same minimum
    id and is identified by that id. Rows that share a key therefore share a group, while similar
    rows, which share dozens of keys, co-occur in only a few groups. ``n_keys`` is the number of
    the group's buckets that contain the row.
    """
    id_bounds = {"group": F.min("id"), "last": F.max("id")}
    skewed_key_hashes = list(find_skewed_keys(postings, ["key"]))
    is_skewed = xxhash64("key").isin(skewed_key_hashes)
    key_window = Window.partitionBy("key")
    with_bounds = postings.filter(~is_skewed).withColumns(
        {n: e.over(key_window) for n, e in id_bounds.items()}
    )
    if skewed_key_hashes:
        # Aggregate the few skewed keys map-side and broadcast the result, so that a hot key's rows
        # are never shuffled into a single task.
        skewed_postings = postings.filter(is_skewed)
        skewed_bounds = skewed_postings.groupBy("key").agg(
            *(agg.alias(name) for name, agg in id_bounds.items())
        )
        with_bounds = with_bounds.unionByName(
            skewed_postings.join(broadcast(skewed_bounds), "key")
        )
    members = with_bounds.filter("group < last").groupBy("group", "id")
    return materialize_to_parquet(members.agg(count("*").alias("n_keys")))


def assign_comparison_sides(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign left and right sides within each group that spans multiple components.

    Rows outside the group's largest component are on the left, and all rows are on the right.
    ``components`` has ``id`` and ``component``; an id missing from it is its own component.
    """
    labelled = join_lookup(members, components, ["id"], spread_by="group")
    labelled = labelled.selectExpr(
        "group", "id", "coalesce(component, id) AS component"
    )
    multi_component_groups = (
        labelled.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            expr("max_by(component, (count, component)) AS largest"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    joined = join_lookup(
        labelled,
        materialize_to_parquet(multi_component_groups),
        ["group"],
        spread_by="id",
        how="inner",
    )
    side_exprs = "component", "component != largest AS is_left", "true AS is_right"
    return joined.selectExpr("group", "id", *side_exprs)


def map_tiles(
    df: DataFrame,
    weight: Column,
    block_weight: int,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare(tile, left, right)`` on each tile, covering all left-right pairs per group.

    ``df`` must have ``group``, ``id``, ``is_left``, ``is_right`` and any columns ``compare`` needs,
    and is scanned twice. ``left`` and ``right`` are row indices into the tile. Each left-right pair
    appears in exactly one tile.
    """

    def count_blocks(side: str) -> Column:
        total_weight = F.sum(when(col(f"is_{side}"), weight))
        return ceil(total_weight / block_weight).alias(f"{side}_blocks")

    def compare_tile(tile: pa.Table) -> pa.Table:
        side_indices = (
            np.flatnonzero(tile[name].to_numpy()) for name in ("in_left", "in_right")
        )
        return compare(tile, *side_indices)

    block_counts = materialize_to_parquet(
        df.groupBy("group").agg(count_blocks("left"), count_blocks("right")).dropna()
    )
    return (
        join_lookup(df, block_counts, ["group"], spread_by="id", how="inner")
        .withColumn("left_block", expr("pmod(xxhash64(id), left_blocks)"))
        .withColumn("right_block", expr("pmod(xxhash64(id), right_blocks)"))
        .withColumn("tile", explode(_tile_ids_for_row()))
        .withColumn("in_left", expr("is_left AND tile DIV right_blocks = left_block"))
        .withColumn("in_right", expr("is_right AND tile % right_blocks = right_block"))
        .select(*df.columns, "tile", "in_left", "in_right")
        .groupBy("group", "tile")
        .applyInArrow(compare_tile, schema)
    )


def _tile_ids_for_row() -> Column:
    """Return the ids of the tiles a row is replicated to, numbered in row-major order.

    A left row goes to an entire row of the tile grid, and a right row to an entire column.
    """
    grid_row = expr(
        "sequence(left_block * right_blocks, (left_block + 1) * right_blocks - 1)"
    )
    grid_column = expr(
        "sequence(right_block, left_blocks * right_blocks - 1, right_blocks)"
    )
    return (
        when(expr("is_left AND is_right"), array_union(grid_row, grid_column))
        .when(col("is_left"), grid_row)
        .when(col("is_right"), grid_column)
    )
