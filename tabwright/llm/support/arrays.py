"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in runs of about this size, which bounds the arrays derived from them.
CHUNK_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
UINT64_MASK = 2**64 - 1


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0] & UINT64_MASK
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1] & UINT64_MASK
    return values ^ (values >> 31)


def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word as a small code, valid within this call, and as a hash, valid everywhere."""
    encoded = pc.dictionary_encode(words)
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    codes = encoded.indices.to_numpy()
    return codes, hashes[codes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += hashes[shift : shift + count]
    return windows


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers between each two offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, and the offsets that part them. A null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``flatten``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of the matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists, at least one, as the rows of a matrix of doubles."""
    return flatten(lists)[0].to_numpy().astype(np.float64).reshape(len(lists), -1)


def text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Consecutive runs of whole texts, each within ``CHUNK_BYTES`` but for its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    firsts = np.flatnonzero(np.diff(starts // CHUNK_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(texts)]))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and the offsets that part them."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets([len(text) for text in texts])


class SetFamily:
    """Non-empty sets of whole numbers, ready to be intersected with each other."""

    def __init__(self, sets: pa.Array | pa.ChunkedArray):
        elements, self._offsets = flatten(sets)
        encoded = pc.dictionary_encode(elements)
        self._elements = encoded.indices.to_numpy()
        self._marked = np.zeros(len(encoded.dictionary), bool)
        self.sizes = np.diff(self._offsets)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many elements the set at index ``one`` shares with each of the ``others``."""
        own = self._elements[self._offsets[one] : self._offsets[one + 1]]
        bounds = lengths_to_offsets(self.sizes[others])
        shifts = np.repeat(self._offsets[others] - bounds[:-1], self.sizes[others])
        self._marked[own] = True
        shared = self._marked[self._elements[np.arange(bounds[-1]) + shifts]]
        self._marked[own] = False
        return segment_sums(shared, bounds)
