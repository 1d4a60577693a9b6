"""SentencePiece encoding (with seeded BPE-dropout) and decoding for DataFrame columns."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, size, struct, xxhash64

from tabwright.functions.columns import column
from tabwright.llm.merge_dropout import segment
from tabwright.llm.pieces import PieceTable
from tabwright.llm.support.arrays import text_chunks
from tabwright.llm.support.rows import text_or_empty, unpack_row

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
    key_columns: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning the key columns, ``piece_ids``, ``n_pieces`` and ``lossless``.

    ``lossless`` is true if the pieces decode back to the input text.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, the
    key columns and the candidate. The output is therefore deterministic per row, and changing the
    seed or key changes the segmentation. Without dropout the output matches SentencePiece, except
    that a literal U+2581 (its whitespace marker) is encoded as byte pieces so that it round-trips.

    Null text is treated as empty and has no pieces. Texts are encoded whole, without a shuffle.
    Keys may be null, duplicate rows produce duplicate results, other columns are ignored, and
    empty input returns no rows. The model is loaded on the driver, by default from the directory
    in the ``TOKENIZER_DIR`` environment variable.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability")
    piece_table = _load_piece_table(model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
        ):
            texts = sub_batch["text"].to_pylist()
            ids = segment(
                piece_table, texts, sub_batch["key"].to_numpy().view(np.uint64), dropout
            )
            lossless = [
                decoded == text for decoded, text in zip(piece_table.decode(ids), texts)
            ]
            yield pa.record_batch(
                {"row": sub_batch["row"], "ids": ids, "lossless": lossless}
            )

    keys = [column(name) for name in key_columns]
    input_df = docs.select(
        struct(*keys).alias("row"),
        xxhash64(lit(seed), *keys).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    schema = (
        f"{input_df.select('row').schema.toDDL()}, ids array<int>, lossless boolean"
    )
    return unpack_row(
        input_df.mapInArrow(encode_batches, schema),
        piece_ids=col("ids"),
        n_pieces=size("ids").cast("long"),
        lossless=col("lossless"),
    )


def decode_pieces(
    df: DataFrame,
    model_file: str | None = None,
    ids_column: str = "piece_ids",
    output_column: str = "text",
) -> DataFrame:
    """Decode each row's piece ids into ``output_column``, replacing it if it already exists.

    A null list decodes to an empty string. Null, special and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    piece_table = _load_piece_table(model_file)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(piece_table.decode(id_lists), pa.string())

    return df.withColumn(output_column, decode(column(ids_column)))


def _load_piece_table(model_file: str | None) -> PieceTable:
    return PieceTable.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
