"""Sum exact per-hash counts across a host's shards and return the totals to the originating shards.

A shard has about as many hashes as words, too many to store one per row. They are shuffled as
compressed blobs (the ``parcel`` column), one per hash range. A host has as many ranges as shards,
so aggregating one range takes about as much memory as one shard, regardless of the host's size.
"""

import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.llm.support.arrays import lengths_to_offsets

PACKED_COUNTS_SCHEMA = "host long, shard long, hash_range long, parcel binary"
EMPTY_PACKED_COUNTS = pa.schema(
    dict.fromkeys(["host", "shard", "hash_range"], pa.int64()) | {"parcel": pa.binary()}
).empty_table()


class HashCounts(NamedTuple):
    """Unsigned hashes and their page counts."""

    hashes: np.ndarray
    n_pages: np.ndarray


def serialize_counts(
    shard: pa.Table, counts: HashCounts, hash_bits: int = 64
) -> pa.Table:
    """Serialize one shard's counts into one blob per hash range.

    The host must have multiple shards. ``hash_bits`` is the bit width of the hashes.
    """
    host, shard_id, n_shards = (
        shard[name][0].as_py() for name in ("host", "shard", "shards")
    )
    order = np.argsort(counts.hashes)
    hashes = counts.hashes[order]
    n_pages = counts.n_pages[order]
    range_ids, starts = np.unique(
        hashes // (2**hash_bits // n_shards + 1), return_index=True
    )
    blobs = [
        _pack(hashes[a:b], n_pages[a:b]) for a, b in pairwise([*starts, len(hashes)])
    ]
    columns = [[host] * len(blobs), [shard_id] * len(blobs), range_ids.tolist(), blobs]
    return pa.table(columns, schema=EMPTY_PACKED_COUNTS.schema)


def deserialize_counts(packed_counts: pa.Table) -> HashCounts:
    """Deserialize and concatenate the counts from all blobs."""
    return _unpack_all(packed_counts)[0]


def aggregate_host_counts(packed_df: DataFrame, min_pages: int) -> DataFrame:
    """Replace each blob's counts with host-level totals, dropping hashes below ``min_pages``."""
    by_range = packed_df.groupBy("host", "hash_range")
    return by_range.applyInArrow(
        lambda group: _sum_counts(group, min_pages), PACKED_COUNTS_SCHEMA
    )


def _sum_counts(packed_counts: pa.Table, min_pages: int) -> pa.Table:
    (hashes, n_pages), offsets = _unpack_all(packed_counts)
    inverse = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(inverse, n_pages).astype(np.int64)[inverse]
    frequent_indices = [
        a + np.flatnonzero(totals[a:b] >= min_pages) for a, b in pairwise(offsets)
    ]
    blobs = pa.array(
        [_pack(hashes[idx], totals[idx]) for idx in frequent_indices], pa.binary()
    )
    packed_totals = packed_counts.drop_columns("parcel").append_column("parcel", blobs)
    return packed_totals.filter([len(idx) > 0 for idx in frequent_indices])


def _pack(hashes: np.ndarray, n_pages: np.ndarray) -> bytes:
    """Delta-encode sorted hashes, then byte-shuffle and compress them with their counts.

    The deltas are small, so their high bytes compress well when stored contiguously.
    """
    deltas = np.diff(hashes, prepend=np.uint64(0))
    values = np.concatenate([deltas, n_pages.astype(np.uint64)]).astype("<u8")
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(blob: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(blob), np.uint8).reshape(8, -1)
    deltas, n_pages = byte_planes.T.copy().view("<u8").reshape(2, -1)
    return np.stack([np.cumsum(deltas), n_pages])


def _unpack_all(packed_counts: pa.Table) -> tuple[HashCounts, np.ndarray]:
    """Return the concatenated counts from all blobs and the offsets of each blob's entries."""
    parts = [_unpack(blob) for blob in packed_counts["parcel"].to_pylist()]
    hashes, n_pages = np.hstack([np.empty((2, 0), np.uint64), *parts])
    return HashCounts(hashes, n_pages.astype(np.int64)), lengths_to_offsets(
        [part.shape[1] for part in parts]
    )
