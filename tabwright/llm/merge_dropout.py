"""Deterministic BPE-dropout segmentation (Provilkov et al., ACL 2020).

Each word's candidate merges are processed in rank order, with ties going to the leftmost. A hash
of the text's key, the candidate's position and the merged piece determines whether the merge is
applied or dropped. Words are split wherever no piece can span two adjacent characters, so they are
independent and one vectorized step can process the next candidate of every word in a batch.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tabwright.llm.pieces import NO_MERGE, PieceTable
from tabwright.llm.support.arrays import (
    GOLDEN_GAMMA,
    UINT64_MASK,
    to_list_array,
    code_points,
    lengths_to_offsets,
    mix64,
)

# Scanning all candidates for every merge is quadratic, so longer words use a heap instead.
MAX_SCAN_WORD_LENGTH = 64
# The smallest code points that need two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = 0x80, 0x800, 0x10000
MERGED_SYMBOL = -1


def segment(
    table: PieceTable, texts: Sequence[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text as piece ids. ``keys`` holds one unsigned 64-bit integer per text."""
    codepoints, offsets = code_points([text and f" {text}" for text in texts])
    candidates = _MergeCandidates(table, codepoints, offsets, keys, dropout)
    candidates.process()
    positions = np.flatnonzero(candidates.symbols[:-1] != MERGED_SYMBOL)
    symbols = candidates.symbols[positions]

    is_unknown = symbols == table.unknown
    unknown_codepoints = codepoints[positions[is_unknown]]
    ids_per_symbol = np.ones(len(symbols), np.int64)
    ids_per_symbol[is_unknown] += np.searchsorted(
        UTF8_LENGTH_BOUNDARIES, unknown_codepoints, side="right"
    )
    ids = np.repeat(symbols, ids_per_symbol).astype(np.int32)
    fallback_bytes = unknown_codepoints.tobytes().decode("utf-32-le").encode()
    ids[ids == table.unknown] = table.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    return to_list_array(
        ids, lengths_to_offsets(ids_per_symbol)[np.searchsorted(positions, offsets)]
    )


class _MergeCandidates:
    """A doubly linked list of symbols, each with a candidate merge with its right neighbour.

    A trailing sentinel, which never merges, acts as the neighbour at both ends of every word.
    """

    def __init__(
        self,
        table: PieceTable,
        codepoints: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.table = table
        self.skip_below = int(dropout * 2**53)
        self.symbols = np.append(
            table.character_ids.take(codepoints, mode="clip"), table.unknown
        )
        positions = np.arange(len(self.symbols))
        sentinel = len(codepoints)
        self.salts = np.repeat(keys - offsets[:-1].astype(np.uint64), np.diff(offsets))
        self.salts += positions[:-1].view(np.uint64)

        pairs = self.symbols * table.size + np.roll(self.symbols, -1)
        inner_pair_indices = table.inner_pairs.get_indexer(pairs)
        inner_pair_indices[offsets - 1] = -1
        is_word_end = inner_pair_indices < 0
        self.word_ends = np.flatnonzero(is_word_end)
        self.following = np.where(is_word_end, sentinel, positions + 1)
        self.preceding = np.where(np.roll(is_word_end, 1), sentinel, positions - 1)
        self.merges = np.append(table.merges.get_indexer(table.inner_pairs), -1)[
            inner_pair_indices
        ]
        self.ranks = table.merge_ranks[self.merges]

    def process(self) -> None:
        """Apply or drop candidate merges until no word has any left."""
        lengths = np.diff(self.word_ends, prepend=-1)
        starts = self.word_ends + 1 - lengths
        is_long = lengths > MAX_SCAN_WORD_LENGTH
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            self._process_long_word(slice(start, start + length))

        distinct_lengths = np.flatnonzero(np.bincount(lengths[~is_long]))
        starts_by_length = {
            length: starts[lengths == length]
            for length in distinct_lengths[distinct_lengths > 1]
        }
        rank_windows = {
            length: sliding_window_view(self.ranks, length - 1)
            for length in starts_by_length
        }
        while starts_by_length:
            selected = []
            for length, word_starts in list(starts_by_length.items()):
                best_positions = word_starts + rank_windows[length][word_starts].argmin(
                    axis=1
                )
                has_candidate = self.ranks[best_positions] != NO_MERGE
                selected.append(best_positions[has_candidate])
                starts_by_length[length] = word_starts[has_candidate]
                if not len(starts_by_length[length]):
                    del starts_by_length[length]
            self._take(np.concatenate(selected))

    def _is_made(
        self, salts: np.ndarray | int, piece_ids: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            mix64((salts + piece_ids * GOLDEN_GAMMA) & UINT64_MASK) >> 11
            >= self.skip_below
        )

    def _take(self, positions: np.ndarray) -> None:
        """Apply or drop the merges at ``positions``, one per word, and update the candidates."""
        merged_ids = self.table.merge_results[self.merges[positions]]
        is_applied = self._is_made(self.salts[positions], merged_ids.view(np.uint64))
        self.ranks[positions] = NO_MERGE
        left = positions[is_applied]
        right = self.following[left]
        before = self.preceding[left]
        after = self.following[right]
        self.following[left], self.preceding[after] = after, left
        self.symbols[left], self.symbols[right] = merged_ids[is_applied], MERGED_SYMBOL
        self.ranks[right] = NO_MERGE

        changed = np.concatenate((before, left))
        right_neighbours = np.concatenate((left, after))
        pairs = self.symbols[changed] * self.table.size + self.symbols[right_neighbours]
        merge_indices = self.table.merges.get_indexer(pairs)
        self.merges[changed], self.ranks[changed] = (
            merge_indices,
            self.table.merge_ranks[merge_indices],
        )

    def _process_long_word(self, word: slice) -> None:
        """Process one word using a heap, skipping stale candidates whose symbols have changed."""
        table = self.table
        salt = int(self.salts[word.start])
        heap = []
        symbols = [*self.symbols[word].tolist(), table.unknown]
        preceding = list(range(-1, len(symbols)))
        following = list(range(1, len(symbols)))

        def push_candidate(left: int, right: int) -> None:
            if (pair := symbols[left] * table.size + symbols[right]) in table.merges:
                merge_index = table.merges.get_loc(pair)
                rank = table.merge_ranks.item(merge_index)
                merged_id = table.merge_results.item(merge_index)
                heapq.heappush(heap, (rank, left, pair, merged_id))

        for position in range(1, len(symbols)):
            push_candidate(position - 1, position)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = following[left]
            is_current = symbols[left] * table.size + symbols[right] == pair
            if is_current and self._is_made(salt + left, merged_id):
                symbols[left], symbols[right] = merged_id, MERGED_SYMBOL
                following[left], preceding[following[right]] = following[right], left
                push_candidate(preceding[left], left)
                push_candidate(left, following[left])
        self.symbols[word] = symbols[:-1]
