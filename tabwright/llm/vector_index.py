"""Approximate nearest neighbour search on balanced posting lists (after Chen et al., NeurIPS 2021).

Only the centroids are held in memory. The posting lists are stored as a table and matched with
queries in a shuffle.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    dense_rank,
    lit,
    pmod,
    xxhash64,
)

from tabwright.llm.centroid_graph import (
    CentroidGraph,
    balanced_centroids,
    squared_distances,
)
from tabwright.llm.support.arrays import as_matrix
from tabwright.llm.support.tiles import map_tiles
from tabwright.llm.support.vectors import (
    ValidVectors,
    filter_valid_vectors,
    vectors_by_id,
)
from tabwright.operators.lookup import join_lookup
from tabwright.operators.neighbors.join import FINGERPRINT_COLUMNS, with_fingerprint
from tabwright.sources.scratch import materialize_to_parquet
from tabwright.sources.tables import create_small_df

MIN_SAMPLE_PER_LIST = 8
BLOCK_VECTORS = 1024
COMPONENTS_PER_BATCH = 1 << 15
# Dot-product distances are only used to shortlist candidates. This tolerance, relative to the
# squared norms, covers their floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12
MATCH_SCHEMA = "query_id long, id long, distance double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index for Euclidean search, listing vectors by nearest centroids.

    Ids must be integers. Rows with the same id are deduplicated, keeping the smallest vector. An
    index or query row is skipped if its id is null, or if its vector is null, all zeros, contains
    a null or non-finite component, or does not have the most common length. Other columns are
    ignored. An empty index or query table returns no rows.
    """

    graph: CentroidGraph | None
    postings: DataFrame
    list_sizes: np.ndarray
    replicas: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        n_lists: int | None = None,
        replicas: int = 3,
        boundary_ratio: float = 1.1,
        sample_components: int = 1 << 22,
    ) -> "VectorIndex":
        """Fit centroids on a sample of at most ``sample_components`` values and index every row.

        ``n_lists`` defaults to twice the square root of the row count, and is capped so that the
        sample has at least eight vectors per list. A vector near a cluster boundary is assigned to
        up to ``replicas`` lists, whose centroids are within ``boundary_ratio`` times the distance
        to its nearest centroid.
        """
        vectors = filter_valid_vectors(vectors_by_id(df, id_column, vector_column))
        if not vectors.size:
            return cls(
                None, vectors.rows.selectExpr("*", "0L AS group"), np.empty(0), replicas
            )
        sample = _sample_vectors(
            vectors, max(1, sample_components // vectors.dimension)
        )
        points = np.unique(as_matrix(sample["vector"]), axis=0)
        target_n_lists = n_lists or math.ceil(2 * math.sqrt(vectors.size))
        n_centroids = max(1, min(target_n_lists, len(points) // MIN_SAMPLE_PER_LIST))
        graph = CentroidGraph.build(balanced_centroids(points, n_centroids))
        select_lists = partial(graph.homes, most=replicas, ratio=boundary_ratio)
        postings = materialize_to_parquet(
            _assign_to_inverted_lists(vectors, select_lists)
        )
        sizes = dict(postings.groupBy("group").count().collect())
        return cls(
            graph,
            postings,
            np.array([sizes.get(i, 0) for i in range(n_centroids)]),
            replicas,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        ratio: float | None = None,
        recall: float = 0.98,
        trial_queries: int = 256,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, a 1-based ``rank``, the neighbour's id and ``distance``.

        A query probes every list whose centroid is within ``ratio`` times the distance to its
        nearest centroid, and additional lists if those hold fewer than ``k`` vectors. If ``ratio``
        is not set, up to ``trial_queries`` queries are run by brute force to find the smallest
        ratio that achieves the target ``recall``. Distances are exact doubles, ties are broken by
        the smaller id, and a query never matches its own id. Only the first ``k + 1`` copies of a
        duplicate vector can therefore appear in the results, so the rest are skipped.
        """
        matches = create_small_df(queries.sparkSession, [], MATCH_SCHEMA)
        dimension = self.graph.centroids.shape[1] if self.graph else 0
        valid_queries = filter_valid_vectors(
            vectors_by_id(queries, id_column, vector_column), dimension
        )
        if valid_queries.size:
            postings = _limit_duplicate_vectors(self.postings, k + 1)
            ratio = ratio or self._least_ratio(
                postings, _sample_vectors(valid_queries, trial_queries), k, recall
            )
            probe_kwargs = {"sizes": self.list_sizes, "least": (k + 1) * self.replicas}
            probes = _assign_to_inverted_lists(
                valid_queries,
                partial(self.graph.within_ratio, ratio=ratio, **probe_kwargs),
            )
            tile_input = materialize_to_parquet(probes).withColumn("is_left", lit(True))
            tile_input = tile_input.unionByName(
                postings.withColumn("is_left", lit(False))
            )
            tile_input = tile_input.withColumn("is_right", ~col("is_left"))
            matches = map_tiles(
                tile_input,
                lit(1),
                BLOCK_VECTORS,
                partial(_search_tile, k),
                MATCH_SCHEMA,
            )
        return _top_k_matches(matches, k).select(
            "query_id", "rank", col("id").alias(id_column), "distance"
        )

    def _least_ratio(
        self, postings: DataFrame, query_sample: pa.Table, k: int, recall: float
    ) -> float:
        """Return the smallest probe ratio that achieves ``recall`` on the sampled queries."""
        query_ids = query_sample["id"].to_numpy()
        query_vectors = as_matrix(query_sample["vector"])

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.take(
                    np.unique(batch["id"].to_numpy(), return_index=True)[1]
                )
                ids = batch["id"].to_numpy()
                vectors = as_matrix(batch["vector"])
                yield from _exact_knn(
                    query_ids, query_vectors, ids, vectors, k
                ).to_batches()

        ground_truth = broadcast(
            _top_k_matches(postings.mapInArrow(brute_force_search, MATCH_SCHEMA), k)
        )
        by_neighbour = self.postings.join(ground_truth, "id").groupBy("query_id", "id")
        neighbours = by_neighbour.agg(collect_set("group")).collect()
        distances = np.sqrt(squared_distances(query_vectors, self.graph.centroids))
        with np.errstate(divide="ignore", invalid="ignore"):
            ratios = np.fmax(distances / distances.min(axis=1, keepdims=True), 1)
        ratios_by_query = dict(zip(query_ids, ratios))
        min_ratios = sorted(
            ratios_by_query[query_id][list_ids].min()
            for query_id, _, list_ids in neighbours
        ) or [1]
        ratio = min_ratios[
            min(math.ceil(recall * len(min_ratios)), len(min_ratios) - 1)
        ] * (1 + 1e-9)
        log.info(
            "A ratio of %.4f reaches a recall of %g on %d queries",
            ratio,
            recall,
            len(query_sample),
        )
        return ratio


def _sample_vectors(vectors: ValidVectors, size: int) -> pa.Table:
    """Sample the ``size`` rows with the lowest id hashes. A loose prefilter avoids a full sort."""
    uniform_hash = pmod(xxhash64("id"), lit(1 << 53)) / (1 << 53)
    candidates = vectors.rows.filter(uniform_hash < (1.2 * size + 100) / vectors.size)
    return candidates.orderBy(uniform_hash, "id").limit(size).toArrow()


def _limit_duplicate_vectors(postings: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids for each distinct vector in each posting list.

    Spark applies the rank limit within each task before the shuffle.
    """
    fingerprinted = with_fingerprint(postings, "struct(group, vector)")
    row_number = F.row_number().over(
        Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("id")
    )
    cutoffs = fingerprinted.withColumn("place", row_number).filter(
        col("place") == max_copies
    )
    cutoffs = materialize_to_parquet(
        cutoffs.selectExpr(*FINGERPRINT_COLUMNS, "id AS last")
    )
    with_cutoffs = join_lookup(
        fingerprinted, cutoffs, FINGERPRINT_COLUMNS, spread_by="id"
    )
    return with_cutoffs.filter("last IS NULL OR id <= last").select(*postings.columns)


def _assign_to_inverted_lists(
    vectors: ValidVectors,
    select_lists: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return an ``id``, ``vector`` and ``group`` row per list that ``select_lists`` assigns."""
    chunk_size = max(1, COMPONENTS_PER_BATCH // vectors.dimension)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                row_indices, list_ids = select_lists(as_matrix(chunk["vector"]))
                yield chunk.take(row_indices).append_column(
                    "group", pa.array(list_ids, pa.int64())
                )

    return vectors.rows.mapInArrow(
        assign_batches, f"{vectors.rows.schema.toDDL()}, group long"
    )


def _search_tile(
    k: int, tile: pa.Table, queries: np.ndarray, listed: np.ndarray
) -> pa.Table:
    ids = tile["id"].to_numpy()
    vectors = as_matrix(tile["vector"])
    return _exact_knn(ids[queries], vectors[queries], ids[listed], vectors[listed], k)


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the exact ``k`` nearest neighbours of each query, excluding its own id."""
    is_not_self = query_ids[:, None] != ids
    approx_sq_distances = np.where(
        is_not_self, squared_distances(queries, vectors), np.inf
    )
    kth = min(k, len(ids)) - 1
    margin = ROUNDING_TOLERANCE * (
        (queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
    )
    threshold = np.partition(approx_sq_distances, kth)[:, kth] + margin
    rows, columns = np.nonzero(
        is_not_self & ~(approx_sq_distances > threshold[:, None])
    )

    chunks = np.array_split(
        np.arange(len(rows)), len(rows) * queries.shape[1] // (1 << 20) + 1
    )
    diffs = (queries[rows[chunk]] - vectors[columns[chunk]] for chunk in chunks)
    distances = np.concatenate([np.sqrt((diff * diff).sum(axis=1)) for diff in diffs])
    order = np.lexsort((ids[columns], distances, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    matches = query_ids[rows[order]], ids[columns[order]], distances[order]
    return pa.table(matches, ["query_id", "id", "distance"])


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, deduplicating vectors found in multiple lists."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k).distinct()
