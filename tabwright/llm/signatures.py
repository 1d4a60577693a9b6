"""Word shingles, b-bit MinHash signatures (Li and König, WWW 2010) and a Hamming distance index."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.support.arrays import (
    encode_words,
    flatten,
    lengths_to_offsets,
    mix64,
    text_chunks,
    window_hashes,
)

# Each signature symbol is the lowest 16 bits of a MinHash value.
SIGNATURE_DTYPE = np.dtype("<u2")
SHINGLES_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_size`` words has a single shingle, and a text with no words has none.
    """
    for chunk in text_chunks(texts):
        tokens, offsets = flatten(
            pc.ascii_split_whitespace(pc.ascii_lower(texts[chunk]))
        )
        is_word = pc.binary_length(tokens).to_numpy() > 0
        _, hashes = encode_words(tokens.filter(is_word))
        for start, end in pairwise(lengths_to_offsets(is_word)[offsets].tolist()):
            ngram_hashes = window_hashes(
                hashes[start:end], max(1, min(shingle_size, end - start))
            )
            shingles = np.sort(mix64(ngram_hashes))
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing: signatures within Hamming distance ``radius`` always share a key.

    The signature is split into enough chunks that, by the pigeonhole principle, at least one has
    at most ``chunk_errors`` mismatches (Norouzi et al., CVPR 2012). Each chunk produces one key
    for every way of masking out ``chunk_errors`` positions.
    """

    length: int
    radius: int
    chunk_errors: int = 1

    def __post_init__(self):
        if self.length // self.n_chunks <= self.chunk_errors:
            raise ValueError(
                f"{self.length} symbols are too few for a radius of {self.radius}"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, length: int, miss_rate: float, chunk_errors: int = 1
    ) -> "HammingIndex":
        """Create an index with the smallest radius that meets the target false negative rate.

        Sets with exactly ``similarity`` exceed the radius with probability at most ``miss_rate``.
        """
        binomial_pmf = (
            math.comb(length, errors)
            * (1 - similarity) ** errors
            * similarity ** (length - errors)
            for errors in range(length + 1)
        )
        radius = sum(cdf < 1 - miss_rate for cdf in accumulate(binomial_pmf))
        return cls(length, radius, chunk_errors)

    @property
    def n_chunks(self) -> int:
        """The minimum number of chunks such that, within the radius, one has few enough errors."""
        return self.radius // (self.chunk_errors + 1) + 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys for each row of ``signatures``."""
        key_positions = [
            list(positions)
            for chunk in np.array_split(np.arange(self.length), self.n_chunks)
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        multipliers = _odd_multipliers(len(key_positions) * self.length).reshape(
            -1, self.length
        )
        keys = [
            signatures[:, positions] @ row[positions]
            for row, positions in zip(multipliers, key_positions)
        ]
        return np.stack(keys, axis=1).view(np.int64)


class MinHasher:
    """Computes signatures of ``length`` symbols, using odd multipliers as hash permutations."""

    def __init__(self, length: int):
        self._factors = _odd_multipliers(length).astype(np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature of a set of shingle hashes."""
        values = shingles.astype(np.uint32)
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_BATCH):
            permuted = self._factors * values[start : start + SHINGLES_PER_BATCH]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(SIGNATURE_DTYPE).tobytes()


def signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of signatures to a matrix with one row of symbols per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), SIGNATURE_DTYPE).reshape(
        len(signatures), -1
    )


def _odd_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
