import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tabwright.llm.support import arrays
from tabwright.llm.support.components import connected_components, to_star_edges
from tabwright.llm.support.tiles import map_tiles
from tabwright.operators import lookup
from tabwright.session import default_settings
from tests.llm.support import SMALL_PARTITION_SETTINGS, smallest_reachable
from tests.support import assert_rows_equal, table


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_star_edges_link_each_node_to_smallest_id_in_component(edges):
    children, parents = to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    component_ids = smallest_reachable(range(-20, 21), edges)
    assert list(zip(children, parents)) == [
        pair for pair in component_ids.items() if pair[0] != pair[1]
    ]


def test_connected_components_merge_across_partitions_and_batches(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, i) for i in range(100, 160)),
        (7, 7),
        (500, 500),
    ]
    component_ids = smallest_reachable({node for edge in edges for node in edge}, edges)
    with default_settings(spark, SMALL_PARTITION_SETTINGS):
        result_df = connected_components(table(spark, edges * 2, "x long, y long"))
    assert_rows_equal(
        result_df, [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


def test_skewed_group_is_split_into_small_tiles_covering_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    side_exprs = "id % 3 = 0 AS is_left", "id % 2 = 0 AS is_right"
    df = spark.range(420).selectExpr(
        "id", "IF(id < 400, 0, id DIV 4) AS group", *side_exprs
    )

    def cross_join_tile(tile, left, right):
        ids = tile["id"].to_numpy()
        a = np.repeat(ids[left], len(right))
        b = np.tile(ids[right], len(left))
        return pa.table({"a": a, "b": b, "tile_rows": np.full(len(a), len(tile))})

    pairs = map_tiles(
        df, lit(1), 20, cross_join_tile, "a long, b long, tile_rows long"
    ).collect()
    group_ids = [0 if i < 400 else i // 4 for i in range(420)]
    expected = [
        (a, b)
        for a in range(0, 420, 3)
        for b in range(0, 420, 2)
        if group_ids[a] == group_ids[b]
    ]
    assert sorted((row.a, row.b) for row in pairs) == expected
    assert max(row.tile_rows for row in pairs) < 70


def test_chunks_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 4)
    texts = ["", "abc", "d", "a long one", None, "é"]
    chunks = [texts[chunk] for chunk in arrays.text_chunks(pa.array(texts))]
    assert chunks == [["", "abc", "d"], ["a long one"], [None, "é"]]
    assert not list(arrays.text_chunks(pa.array([], pa.string())))
