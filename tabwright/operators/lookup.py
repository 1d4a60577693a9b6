"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tabwright.functions.columns import column, quoted
from tabwright.session import max_skewed_keys

BROADCAST_BYTES = 16 << 20
# Per-row overhead in a broadcast hash table, excluding the column values.
ROW_OVERHEAD_BYTES = 48
ROWS_PER_SALT = 250_000
SAMPLED_ROWS_PER_SALT = 100


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    ``lookup_df`` is read more than once, so it should be a stored table or a checkpoint. It is
    broadcast if its estimated size is small enough. Otherwise ``df`` is sampled to find skewed
    keys, including null and unmatched ones. These are salted with the hash of ``spread_by``, a
    high-cardinality column of ``df``, and their lookup rows are replicated for each salt. ``how``
    is ``left``, ``inner``, ``semi`` or ``anti``. Streaming DataFrames cannot be sampled, so their
    keys are not salted.
    """
    if _estimate_size_bytes(lookup_df) <= BROADCAST_BYTES:
        return _null_safe_join(df, broadcast(lookup_df), keys, how)
    n_salts = None if df.isStreaming else _salt_count(df, keys)
    if n_salts is None:
        return _null_safe_join(df, lookup_df.hint("merge"), keys, how)

    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(column(spread_by)), n_salts))
    return _null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each key too large for one task to the number of tasks it needs.

    Skew is estimated from a sample. Any other key either has few rows or makes up a small
    fraction of a shuffle partition.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    samples_per_salt = round(fraction * ROWS_PER_SALT)
    skewed_counts = (
        df.sample(fraction, seed=0)
        .groupBy(xxhash64(*map(column, keys)))
        .count()
        .filter(col("count") > samples_per_salt)
        .orderBy(desc("count"))
        .take(max_skewed_keys(df.sparkSession))
    )
    return {
        key_hash: 1 << (count // samples_per_salt).bit_length()
        for key_hash, count in skewed_counts
    }


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts (a power of two) for each row's key, or None if there is no skew."""
    hashes_by_count: dict[int, list[int]] = {}
    for hash_value, count in find_skewed_keys(df, keys).items():
        hashes_by_count.setdefault(count, []).append(hash_value)
    key_hash = xxhash64(*map(column, keys))
    cases = [
        when(key_hash.isin(hashes), count) for count, hashes in hashes_by_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def _estimate_size_bytes(df: DataFrame) -> int:
    row_size_sql = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(f"sum({ROW_OVERHEAD_BYTES} + {row_size_sql})").first()[0] or 0


def _byte_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            _byte_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        item_size_sql = _byte_size_sql("item", kind.elementType)
        if item_size_sql.isdigit():
            return f"24 + coalesce({item_size_sql} * array_size({value}), 0)"
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_size_sql}), 8)"
    return "8"
