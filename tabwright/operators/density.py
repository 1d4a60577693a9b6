"""Multivariate outlier detection with the local outlier factor (Breunig et al., SIGMOD 2000).

The score is the negated ratio of the mean density of a row's neighbours to its own density, so
inliers score near -1 and outliers much lower.
"""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, spark_partition_id, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from tabwright.functions.columns import column
from tabwright.operators.lookup import join_lookup
from tabwright.operators.missing import is_complete
from tabwright.operators.neighbors.blocks import as_lists, as_matrix, release_memory
from tabwright.operators.neighbors.cell_search import Ranking
from tabwright.operators.neighbors.join import (
    FINGERPRINT_COLUMNS,
    NeighborIndex,
    limit_duplicate_points,
    assemble_vector,
    with_fingerprint,
)
from tabwright.operators.ranking import with_rank
from tabwright.session import checkpoint, register_pickle_by_value

NUM_NEIGHBORS = 20
OUTLIER_THRESHOLD = -1.5
# Compare distances to this many decimals so floating-point error cannot affect neighbour selection.
DISTANCE_DECIMALS = 9
# Keeps the density of duplicate points finite.
DENSITY_EPSILON = 1e-10
# Approximate neighbours are at most this many times as far away as the true nearest neighbours.
ESTIMATE_SAFETY_FACTOR = 1.2
BATCHES_PER_CHUNK = 32
PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "home": pa.int32(),
        "radius": pa.float64(),
        "density": pa.float64(),
        "score": pa.float64(),
        "ids": pa.list_(pa.int64()),
        "distances": pa.list_(pa.float64()),
    }
)

register_pickle_by_value(__name__)


def local_outlier_factor(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int = NUM_NEIGHBORS,
    exact: bool = True,
) -> DataFrame:
    """Return ``score`` and ``label`` (-1 for outliers, else 1) for rows with no missing features.

    Features are not scaled. If ``exact`` is false, the search skips regions that could only contain
    slightly closer neighbours. IDs must be unique and non-null, and may be of any orderable type.
    """
    vectors_df = df.where(is_complete(df, features))
    vectors_df = vectors_df.select(
        column(id_column).alias("key"), assemble_vector(features)
    )
    approx_factor = 1.0 if exact else ESTIMATE_SAFETY_FACTOR
    key_type = vectors_df.schema["key"].dataType
    if isinstance(key_type, IntegralType):
        scores_df = _scores(
            vectors_df.selectExpr("bigint(key) AS id", "vector"),
            len(features),
            k,
            approx_factor,
        )
        scores_df = scores_df.withColumn("key", col("id").cast(key_type))
    else:
        vectors_df = with_rank(vectors_df, ["key"], "id")
        scores_df = _scores(
            vectors_df.select("id", "vector"), len(features), k, approx_factor
        )
        scores_df = scores_df.join(vectors_df.select("id", "key"), "id")
    label = when(col("score") < OUTLIER_THRESHOLD, -1).otherwise(1)
    return scores_df.select(col("key").alias(id_column), "score", label.alias("label"))


def _scores(df: DataFrame, n_features: int, k: int, approx_factor: float) -> DataFrame:
    """Return ``id`` and ``score`` for a DataFrame with an integer ``id`` and a ``vector``."""
    index = NeighborIndex(
        limit_duplicate_points(df, k + 1), [1.0] * n_features, outline=df
    )
    if index.size < 2:
        return df.limit(0).selectExpr("id", "-1D AS score")
    knn_df = index.search_own(Ranking(k + 1, DISTANCE_DECIMALS), approx_factor)
    points_df = checkpoint(
        knn_df.mapInArrow(
            _score_within_partition, from_arrow_schema(PARTIAL_SCORE_SCHEMA)
        )
    )
    n_groups = len(index.cell_sizes)
    if index.slabs:
        # A whole cell is too large for one task, so group by the partitions it was split into.
        n_groups = points_df.rdd.getNumPartitions()
        points_df = points_df.withColumn("home", spark_partition_id())
    scores_df = _score_across_cells(points_df, n_groups)

    # Duplicates excluded from the search score -1: their neighbours are equally dense duplicates.
    capped_df = with_fingerprint(index.points.where(col("place") == k + 1))
    capped_df = capped_df.selectExpr(*FINGERPRINT_COLUMNS, "id AS last_searched")
    duplicates_df = join_lookup(
        with_fingerprint(df),
        capped_df,
        FINGERPRINT_COLUMNS,
        spread_by="id",
        how="inner",
    )
    return scores_df.union(
        duplicates_df.where("id > last_searched").selectExpr("id", "-1D")
    )


class _Lists(NamedTuple):
    """Neighbour lists for a batch of points, with one row of ``ids`` and ``distances`` per point.

    ``own`` holds the ID of each point and ``home`` the cell that it belongs to.
    """

    own: np.ndarray
    home: np.ndarray
    ids: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Lists":
        """Build from an Arrow batch, copying the data so that the batch can be freed."""
        point_ids = batch["id"].to_numpy().copy()
        list_size = len(batch["ids"][0])
        ids = as_matrix(batch["ids"], list_size)
        distances = as_matrix(batch["distances"], list_size)
        # Remove each point from its own list. If ties displaced it, drop the last entry instead.
        is_neighbor = ids != point_ids[:, None]
        is_neighbor[is_neighbor.all(axis=1), -1] = False
        neighbor_arrays = (
            matrix[is_neighbor].reshape(len(point_ids), -1)
            for matrix in (ids, distances)
        )
        return cls(point_ids, batch["home"].to_numpy().copy(), *neighbor_arrays)


def _score_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the densities and scores that depend only on points in the same partition.

    Partitions contain whole cells, so only points near a cell boundary remain unscored and retain
    their neighbour lists.
    """
    while chunk := [_Lists.of(batch) for batch in islice(batches, BATCHES_PER_CHUNK)]:
        yield from _score_chunk(chunk)
        chunk.clear()
        release_memory()


def _score_chunk(chunk: list[_Lists]) -> Iterator[pa.RecordBatch]:
    """Score one batch at a time, sharing only each point's radius and density across batches."""
    index = pd.Index(np.concatenate([batch.own for batch in chunk]))

    def get_positions(ids: np.ndarray) -> np.ndarray:
        return index.get_indexer(ids.ravel()).reshape(ids.shape)

    # Neighbours outside this chunk map to position -1, which holds a NaN sentinel.
    radii = [batch.distances.max(axis=1) for batch in chunk]
    all_radii = np.concatenate([*radii, [np.nan]])
    reach_distances = (
        np.maximum(batch.distances, all_radii[get_positions(batch.ids)])
        for batch in chunk
    )
    densities = [
        1 / (reach_dist.mean(axis=1) + DENSITY_EPSILON)
        for reach_dist in reach_distances
    ]
    all_densities = np.concatenate([*densities, [np.nan]])

    for (point_ids, cell_ids, ids, distances), radius, density in zip(
        chunk, radii, densities
    ):
        score = -all_densities[get_positions(ids)].mean(axis=1) / density
        is_unscored = np.isnan(score)
        row_indices = np.repeat(np.flatnonzero(is_unscored), ids.shape[1])
        list_arrays = (
            as_lists(row_indices, m[is_unscored].ravel(), len(point_ids))
            for m in (ids, distances)
        )
        yield pa.record_batch(
            [point_ids, cell_ids, radius, density, score, *list_arrays],
            schema=PARTIAL_SCORE_SCHEMA,
        )


def _score_across_cells(points_df: DataFrame, n_cells: int) -> DataFrame:
    """Score the remaining points without shuffling one row per neighbour pair.

    Neighbour lists are partitioned by ``home`` cell. Each cell looks up the radius, and then the
    density, of each referenced point once, regardless of how many of its lists contain that point.
    """
    unscored_df = points_df.where("isnan(score)")
    explode_with_self = "explode(array_append(ids, id)) AS neighbor"
    referenced_df = unscored_df.selectExpr("home", explode_with_self).distinct()
    by_cell_df = unscored_df.select("home", "id", "ids", "distances").repartitionById(
        n_cells, "home"
    )

    def join_neighbor_values(values_df: DataFrame, edges_df: DataFrame) -> GroupedData:
        lookup_df = referenced_df.join(
            values_df.withColumnRenamed("id", "neighbor"), "neighbor"
        )
        lookup_df = lookup_df.repartitionById(n_cells, "home").hint("shuffle_hash")
        return edges_df.join(lookup_df, ["home", "neighbor"]).groupBy("home", "id")

    def union_with_scored(
        grouped: GroupedData, col_name: str, agg_sql: str
    ) -> DataFrame:
        scored_df = points_df.where("NOT isnan(score)").select("id", col_name)
        return scored_df.union(grouped.agg(expr(agg_sql)).drop("home"))

    edges_df = by_cell_df.selectExpr("*", "posexplode(ids) AS (place, neighbor)")
    density_sql = f"1 / (avg(greatest(distances[place], radius)) + {DENSITY_EPSILON})"
    densities_df = union_with_scored(
        join_neighbor_values(points_df.select("id", "radius"), edges_df),
        "density",
        density_sql,
    )
    score_sql = (
        "-avg(IF(neighbor = id, NULL, density)) / max(IF(neighbor = id, density, NULL))"
    )
    return union_with_scored(
        join_neighbor_values(
            densities_df, by_cell_df.selectExpr("*", explode_with_self)
        ),
        "score",
        score_sql,
    )
