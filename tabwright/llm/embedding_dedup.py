"""Find near-duplicate embeddings using lattice LSH for candidates and cosine similarity to verify.

Vectors within half the threshold angle of the same leader form a clique. By the triangle inequality
they are all linked, so their edges are counted without comparing them. Only pairs from different
cliques are compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
)

from tabwright.llm.lattice import LatticeHash
from tabwright.llm.support.arrays import SetFamily, as_matrix, matrix_to_list_array
from tabwright.llm.support.components import connected_components, to_star_edges
from tabwright.llm.support.tiles import (
    map_tiles,
    group_candidates,
    assign_comparison_sides,
)
from tabwright.llm.support.vectors import filter_valid_vectors, vectors_by_id
from tabwright.operators.lookup import join_lookup
from tabwright.sources.scratch import materialize_to_parquet

BLOCK_VECTORS = 1024
# Added to the clique cosine cutoff so that rounding error never admits a pair below the threshold.
ROUNDING_TOLERANCE = 1e-12
FINGERPRINT_SQL = (
    "struct(xxhash64(vector), xxhash64(1, vector), size(vector), id IS NULL)"
)


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    hashing: LatticeHash | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each vector's id, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked if they share a hash bucket and their double-precision cosine similarity
    is at least ``threshold``. The default hashing is sized for the input and, at any size, has over
    99% recall for pairs exactly at the threshold. ``component_id`` is the smallest id in the
    connected component, and that row is marked ``kept``. Identical vectors are hashed once, and
    cliques take linear time. Other edges are counted within tiles and never materialized.

    Ids must be integers. Rows with the same id are deduplicated, keeping the minimum vector. A row
    has no links and is kept if its id is null, or if its vector is null, zero, contains a null or
    non-finite element, or differs from the most common dimension. Other columns are ignored, and
    empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0 and at most 1")
    vectors = vectors_by_id(df, id_column, vector_column)
    vectors = vectors.withColumn("fingerprint", expr(FINGERPRINT_SQL))
    valid = filter_valid_vectors(vectors)
    hashing = hashing or LatticeHash.sized_for(valid.size)
    dedup_aggs = F.min("id").alias("id"), count("*").alias("copies")
    distinct = materialize_to_parquet(
        valid.rows.groupBy("fingerprint", "vector").agg(*dedup_aggs)
    )
    edges = materialize_to_parquet(
        _find_edges(distinct.drop("fingerprint"), threshold, hashing)
    )
    components = connected_components(edges.select("id", "root"))
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    duplicates = (
        distinct.join(degrees.hint("merge"), "id", "left")
        .join(components.hint("merge"), "id", "left")
        .withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
        .filter("n_links > 0")
        .selectExpr("fingerprint", "n_links", "coalesce(component, id) AS component")
    )
    return join_lookup(
        vectors, materialize_to_parquet(duplicates), ["fingerprint"], spread_by="id"
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
        expr("coalesce(component = id, true)").alias("kept"),
    )


def _find_edges(
    distinct: DataFrame, threshold: float, hashing: LatticeHash
) -> DataFrame:
    """Return each vector's ``id``, ``n_links`` and component ``root`` per clique or tile."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = hashing.cells(_normalize_vectors(batch["vector"]), threshold)
            yield pa.record_batch(
                {"id": batch["id"], "cells": matrix_to_list_array(cells)}
            )

    cells = materialize_to_parquet(
        distinct.mapInArrow(hash_batches, "id long, cells array<long>")
    )
    members = group_candidates(cells.select("id", explode("cells").alias("key")))
    cliques = materialize_to_parquet(_assign_cliques(distinct, members, threshold))
    cumulative_groups = collect_list("group").over(
        Window.partitionBy("id").orderBy("group")
    )
    candidates = (
        assign_comparison_sides(members, cliques)
        .withColumn("groups_so_far", cumulative_groups)
        .join(distinct.hint("merge"), "id")
    )
    schema = "id long, n_links long, root long"
    cross_edges = map_tiles(
        candidates, lit(1), BLOCK_VECTORS, partial(_count_links, threshold), schema
    )
    return cross_edges.unionByName(_count_clique_edges(distinct, cliques))


def _assign_cliques(
    distinct: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Set each id's ``component`` to its lowest-id group leader within half the threshold angle."""

    @arrow_udf("double")
    def cosine(vectors: pa.Array, leaders: pa.Array) -> pa.Array:
        return pa.array(
            (_normalize_vectors(vectors) * _normalize_vectors(leaders)).sum(axis=1)
        )

    member_vectors = members.join(distinct.hint("merge"), "id")
    leaders = materialize_to_parquet(
        member_vectors.filter("group = id").selectExpr("group", "vector AS leader")
    )
    return (
        join_lookup(
            member_vectors.filter("group < id"),
            leaders,
            ["group"],
            spread_by="id",
            how="inner",
        )
        .withColumn("cosine", cosine.asNondeterministic()("vector", "leader"))
        .filter(
            col("cosine") >= math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
        )
        .groupBy("id")
        .agg(F.min("group").alias("component"))
    )


def _count_clique_edges(distinct: DataFrame, cliques: DataFrame) -> DataFrame:
    """Count each vector's edges to all copies of the other vectors in its clique."""
    labelled = distinct.join(cliques.hint("merge"), "id", "left")
    labelled = labelled.selectExpr("id", "copies", "coalesce(component, id) AS root")
    sizes = labelled.groupBy("root").agg(
        F.sum("copies").alias("size"), F.max("id").alias("last")
    )
    sizes = materialize_to_parquet(sizes.filter("root < last").drop("last"))
    with_sizes = join_lookup(labelled, sizes, ["root"], spread_by="id", how="inner")
    return with_sizes.selectExpr("id", "size - copies AS n_links", "root")


def _count_links(
    threshold: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Count cross-clique edges in a tile. Each pair is counted only in its first shared group."""
    column_names = "id", "copies", "component", "is_left"
    ids, copies, clique, is_left = (tile[name].to_numpy() for name in column_names)
    unit_vectors = _normalize_vectors(tile["vector"])
    groups = SetFamily(tile["groups_so_far"])
    linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        clique[left, None] != clique[right]
    )
    # Left-side rows are also on the right side, so deduplicate the symmetric pairs among them.
    linked &= (ids[left, None] < ids[right]) | ~is_left[right]
    for row in np.flatnonzero(linked.any(axis=1)):
        matches = np.flatnonzero(linked[row])
        linked[row, matches] = groups.overlaps(left[row], right[matches]) == 1

    rows, columns = np.nonzero(linked)
    src, dst = left[rows], right[columns]
    n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    root = ids.copy()
    children, parents = to_star_edges(src, dst)
    root[children] = ids[parents]
    edges = pa.table({"id": ids, "n_links": n_links.astype(np.int64), "root": root})
    return edges.filter(n_links > 0)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
