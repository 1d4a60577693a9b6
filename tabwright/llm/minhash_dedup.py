"""Find near-duplicate documents with a multi-index Hamming join of b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Bucket by index key, so any two signatures within the Hamming radius share a candidate group.
3. Compare each document with the leader (smallest id) of its closest group. This resolves most of
   a near-duplicate cluster in linear time, regardless of its size.
4. Compare documents still outside their group's largest component with the whole group, in
   tiles, so no match within the radius is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, min_by

from tabwright.functions.columns import column
from tabwright.llm.signatures import (
    HammingIndex,
    MinHasher,
    shingle_sets,
    signature_matrix,
)
from tabwright.llm.support.arrays import (
    SetFamily,
    to_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
    text_chunks,
)
from tabwright.llm.support.components import (
    EDGE_SCHEMA,
    connected_components,
    to_star_edges,
)
from tabwright.llm.support.rows import (
    deduplicate_by_id,
    pack_row,
    text_or_empty,
    unpack_row,
    integer_id_column,
)
from tabwright.llm.support.tiles import (
    map_tiles,
    group_candidates,
    assign_comparison_sides,
)
from tabwright.operators.lookup import join_lookup
from tabwright.session import spread
from tabwright.sources.scratch import materialize_to_parquet

# Target block size in shingles. A fixed per-document overhead bounds the documents per block.
BLOCK_SHINGLES = 2_000_000
EXTRA_SHINGLES_PER_DOCUMENT = 4_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``threshold``. A pair exactly at the threshold falls outside the
    index radius with probability ``miss_rate``; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signature_length: int = 128
    miss_rate: float = 1e-4

    @property
    def index(self) -> HammingIndex:
        """The Hamming index that satisfies ``miss_rate``."""
        return HammingIndex.for_similarity(
            self.threshold, self.signature_length, self.miss_rate
        )


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Every match is verified against the full shingle sets. Ids must be integers. Rows with the same
    id are treated as one document, using the minimum text. A row with a null id, null text or no
    words matches nothing and is kept. Other columns are ignored, and empty input returns no rows.
    """
    input_columns = integer_id_column(docs, id_column), text_or_empty(
        text_column
    ).alias("text")
    texts_df = spread(deduplicate_by_id(docs.select(*input_columns), "text"))
    sketch_schema = "id long, n_shingles long, fingerprint binary, signature binary"
    sketches_df = materialize_to_parquet(
        texts_df.mapInArrow(partial(_compute_signatures, likeness), sketch_schema)
    )
    distinct_df = materialize_to_parquet(
        sketches_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "signature")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    components_df = _cluster_documents(
        texts_df, distinct_df.select("id", "signature"), likeness
    )
    component_lookup_df = (
        join_lookup(distinct_df, components_df, ["id"], spread_by="id")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, id) AS component")
    )
    return join_lookup(
        sketches_df,
        materialize_to_parquet(component_lookup_df),
        ["fingerprint"],
        spread_by="id",
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        expr("coalesce(component = id, true)").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns and one row per id."""
    flagged_df = find_near_duplicates(docs, likeness, id_column, text_column)
    packed_df = pack_row(docs, integer_id_column(docs, id_column))
    dropped_ids_df = materialize_to_parquet(
        flagged_df.filter("NOT kept").select(column(id_column).alias("id"))
    )
    duplicate_ids_df = materialize_to_parquet(
        packed_df.groupBy("id").count().filter("id IS NOT NULL AND count > 1")
    )
    retained_df = join_lookup(
        packed_df, dropped_ids_df, ["id"], spread_by="id", how="anti"
    )
    if duplicate_ids_df.count():
        min_text_row = min_by("row", coalesce(col("row")[text_column], lit("")))
        deduplicated_df = (
            retained_df.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(min_text_row.alias("row"))
        )
        retained_df = deduplicated_df.unionByName(retained_df.filter("id IS NULL"))
    return unpack_row(retained_df)


def _cluster_documents(
    texts_df: DataFrame, signatures_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``id`` and ``component`` for each document connected to a smaller id."""
    keys_df = signatures_df.mapInArrow(
        partial(_compute_index_keys, likeness.index), "id long, keys array<long>"
    )
    members_df = group_candidates(keys_df.select("id", explode("keys").alias("key")))
    candidate_ids_df = materialize_to_parquet(members_df.select("id").distinct())
    candidate_texts_df = join_lookup(
        texts_df, candidate_ids_df, ["id"], spread_by="id", how="semi"
    )
    shingles_schema = "id long, n_shingles long, signature binary, shingles array<long>"
    shingles_df = materialize_to_parquet(
        candidate_texts_df.mapInArrow(
            partial(_compute_shingle_sets, likeness), shingles_schema
        )
    )

    def find_verified_edges(sides_df: DataFrame) -> DataFrame:
        weight = col("n_shingles") + EXTRA_SHINGLES_PER_DOCUMENT
        joined_df = sides_df.join(shingles_df.hint("merge"), "id")
        return map_tiles(
            joined_df,
            weight,
            BLOCK_SHINGLES,
            partial(_verify_candidate_pairs, likeness),
            EDGE_SCHEMA,
        )

    initial_components_df = connected_components(
        find_verified_edges(_pair_with_leaders(members_df))
    )
    return connected_components(
        initial_components_df.union(
            find_verified_edges(
                assign_comparison_sides(members_df, initial_components_df)
            )
        )
    )


def _pair_with_leaders(members_df: DataFrame) -> DataFrame:
    """Pair each document with the lower-id group leader it shares the most buckets with."""
    closest_group = expr("min_by(group, (-n_keys, group))").alias("group")
    followers_df = members_df.filter("group < id").groupBy("id").agg(closest_group)
    sides_df = followers_df.selectExpr(
        "group", "explode(array(group, id)) AS id"
    ).distinct()
    side_exprs = "id AS component", "id = group AS is_left", "id > group AS is_right"
    return materialize_to_parquet(sides_df).selectExpr("group", "id", *side_exprs)


def _compute_signatures(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinHasher(likeness.signature_length)
    for batch in batches:
        sizes, fingerprints, signatures = [], [], []
        doc_shingles = shingle_sets(batch["text"], likeness.shingle_words)
        for has_id, shingles in zip(batch["id"].is_valid().to_pylist(), doc_shingles):
            is_eligible = has_id and len(shingles) > 0
            sizes.append(len(shingles))
            fingerprints.append(
                xxhash.xxh3_128_digest(shingles) if is_eligible else None
            )
            signatures.append(hasher.signature(shingles) if is_eligible else None)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "signature": pa.array(signatures, pa.binary()),
            }
        )


def _compute_index_keys(
    index: HammingIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = index.keys(signature_matrix(batch["signature"]))
        yield pa.record_batch({"id": batch["id"], "keys": matrix_to_list_array(keys)})


def _compute_shingle_sets(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinHasher(likeness.signature_length)
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        doc_shingles = list(shingle_sets(sub_batch["text"], likeness.shingle_words))
        sizes = [len(shingles) for shingles in doc_shingles]
        yield pa.record_batch(
            {
                "id": sub_batch["id"],
                "n_shingles": sizes,
                "signature": [hasher.signature(shingles) for shingles in doc_shingles],
                "shingles": to_list_array(
                    np.concatenate(doc_shingles).view(np.int64),
                    lengths_to_offsets(sizes),
                ),
            }
        )


def _verify_candidate_pairs(
    likeness: SimilarityConfig, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return verified edges between the tile's components, skipping already connected pairs."""
    radius = likeness.index.radius
    threshold = Fraction(likeness.threshold).limit_denominator(10**6)
    signatures = signature_matrix(tile["signature"])
    doc_shingles = SetFamily(tile["shingles"])
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    right_signatures = signatures[right]
    for left_row in left:
        distances = (right_signatures != signatures[left_row]).sum(
            axis=1, dtype=np.uint16
        )
        candidates = right[
            (distances <= radius) & (components[right] != components[left_row])
        ]
        if not len(candidates):
            continue
        intersection_sizes = doc_shingles.overlaps(left_row, candidates)
        union_sizes = (
            doc_shingles.sizes[left_row]
            + doc_shingles.sizes[candidates]
            - intersection_sizes
        )
        matches = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        components[np.isin(components, components[matches])] = components[left_row]
    return pa.table(to_star_edges(initial_components, components), ["child", "parent"])
