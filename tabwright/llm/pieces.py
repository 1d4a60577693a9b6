"""A SentencePiece BPE vocabulary as lookup tables, and decoding with it."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tabwright.llm.support.arrays import to_list_array, flatten

SPACE_MARKER = "\u2581"
NO_MERGE = np.iinfo(np.int32).max
# Case, a ligature, a tab and runs of spaces: what a model that loses information would change.
NORMALISATION_PROBE = "  A \ufb01\tb  "


@dataclass(frozen=True)
class PieceTable:
    """What encoding and decoding need of a model, as arrays that tasks can hold.

    Two pieces in a row are the number ``left * size + right``. ``merges`` lists those that form a
    piece, and ``merge_results`` and ``merge_ranks`` say which and how early, with a last entry
    for all other pairs. ``inner_pairs`` lists the pairs of characters found inside any piece.
    """

    size: int
    unknown: int
    character_ids: np.ndarray
    byte_ids: np.ndarray
    merges: pd.Index
    merge_results: np.ndarray
    merge_ranks: np.ndarray
    inner_pairs: pd.Index
    surfaces: pa.Array

    @classmethod
    def load(cls, model_file: str) -> "PieceTable":
        """Read a BPE model with byte fallback that adds a leading space and changes no more."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        size = model.get_piece_size()
        unknown = model.unk_id()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        unchanged = f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARKER)
        if unknown in byte_ids or model.normalize(NORMALISATION_PROBE) != unchanged:
            raise ValueError(
                f"{model_file} lacks byte fallback or normalises text, so it is lossy"
            )

        special = model.is_byte, model.is_control, model.is_unknown, model.is_unused
        ordinary = (
            i for i in range(size) if not any(is_kind(i) for is_kind in special)
        )
        ids = {model.id_to_piece(i).replace(SPACE_MARKER, " "): i for i in ordinary}
        characters = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        character_ids = np.full(max(characters) + 2, unknown, np.int64)
        character_ids[list(characters)] = list(characters.values())

        def pair(left: str, right: str) -> int | None:
            return (
                ids[left] * size + ids[right] if left in ids and right in ids else None
            )

        merges = {
            pair(p[:cut], p[cut:]): i
            for p, i in ids.items()
            for cut in range(1, len(p))
        }
        merges.pop(None, None)
        ranks = np.unique(
            [-model.get_score(i) for i in merges.values()], return_inverse=True
        )[1]
        surfaces = {i: piece.encode() for piece, i in ids.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        return cls(
            size,
            unknown,
            character_ids,
            np.array(byte_ids),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), unknown]),
            np.append(ranks, NO_MERGE).astype(np.int32),
            pd.Index(
                sorted(
                    {pair(*two) for piece in ids for two in pairwise(piece)} - {None}
                )
            ),
            pa.array([surfaces.get(i, b"") for i in range(size)]),
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """The texts that lists of ids spell; see ``decode_pieces``."""
        ids, offsets = flatten(id_lists)
        ids = ids.fill_null(self.unknown).to_numpy()
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        )
        spelled = pc.binary_join(to_list_array(surfaces, offsets), b"").to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in spelled]
