"""Compute connected components of an edge list by hooking and pointer jumping.

Edges point from a child to a parent with a smaller id. Each iteration replaces every parent with
its own parent and then merges the parents of each child (Liu and Tarjan, SOSA 2019), until every
component is a star graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabwright.operators.lookup import join_lookup
from tabwright.sources.scratch import materialize_to_parquet

EDGE_SCHEMA = "child long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for every non-root node.

    ``edges`` has two integer columns, in any order and direction. Tasks that produce edges should
    reduce them with ``to_star_edges``, so that no id is the larger endpoint of more than one edge
    per task.
    """
    directed_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    while True:
        by_child = directed_edges.repartition("child").sortWithinPartitions("child")
        forest = materialize_to_parquet(
            by_child.mapInArrow(_reduce_to_stars, EDGE_SCHEMA)
        )
        unconverged = materialize_to_parquet(_find_unconverged_nodes(forest))
        if not unconverged.count():
            return forest.toDF("id", "component")
        with_grandparents = join_lookup(
            forest, unconverged, ["parent"], spread_by="child"
        )
        directed_edges = with_grandparents.selectExpr(
            "child", "coalesce(grandparent, parent) AS parent"
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root id, in ascending order, to the smallest id it can reach."""
    ids, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    root = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    children = np.flatnonzero(root != np.arange(len(ids)))
    return ids[children], ids[root[children]]


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to star edges.

    The last child is carried over because its edges may continue in the next batch.
    """
    child = parent = np.empty(0, np.int64)
    for batch in batches:
        child, parent = to_star_edges(
            np.append(child[-1:], batch["child"]),
            np.append(parent[-1:], batch["parent"]),
        )
        yield pa.record_batch({"child": child[:-1], "parent": parent[:-1]})
    yield pa.record_batch({"child": child[-1:], "parent": parent[-1:]})


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return non-root nodes with children or multiple parents, as ``parent`` and ``grandparent``."""
    endpoints = forest.selectExpr("stack(2, child, parent, parent, NULL) AS (id, up)")
    nodes = endpoints.groupBy("id").agg(
        F.min("up").alias("grandparent"),
        expr("min(up) < max(up) OR count(up) < count(*)").alias("in_between"),
    )
    unconverged = nodes.filter("grandparent IS NOT NULL AND in_between")
    return unconverged.selectExpr("id AS parent", "grandparent")
