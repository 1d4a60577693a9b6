"""Remove the lines that many different sites share, with DataFrame functions alone.

How often one site repeats a line does not matter, only on how many sites it stands. Lines end at a
line feed and are compared by a 64-bit hash, without the white space around them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm.support.rows import pack_row, row_key, unpack_row
from tabwright.operators.lookup import join_lookup
from tabwright.sources.scratch import materialize_to_parquet

TRIM_CHARS = " \t\x0b\x0c\r"
# An estimate decides alone only if it lies this many standard errors from the threshold.
MARGIN_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int,
    text_column: str = "text",
    site_column: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """``line_hash`` and ``n_sites`` of the lines on at least ``min_sites`` sites.

    Each line's sites go into a HyperLogLog sketch of ``2 ** sketch_bits`` registers, which tasks
    merge before the shuffle. Only lines whose estimate is near the threshold are counted exactly,
    which ``is_exact`` tells. Blank lines are never widespread, and a null site is no site.
    """
    sightings = _hash_lines(
        docs, text_column, column(site_column).cast("string").alias("site")
    )
    sightings = sightings.filter("site IS NOT NULL").withColumn(
        "site", xxhash64("site")
    )
    margin = 1 + min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = materialize_to_parquet(
        sightings.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"))
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_clear = col("n_sites") > min_sites + margin
    doubtful = estimates.filter(~is_clear).select("line_hash")
    once_per_site = sightings.select("line_hash", "site").distinct()
    counted = (
        join_lookup(
            once_per_site, doubtful, ["line_hash"], spread_by="site", how="semi"
        )
        .groupBy("line_hash")
        .agg(count("*").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return counted.unionByName(
        estimates.filter(is_clear).withColumn("is_exact", lit(False))
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """Every row, its text without the widespread lines, with ``n_lines`` and ``n_removed``.

    The other lines keep their order and every character. A text that consists of widespread lines
    becomes empty, also if it is one article mirrored on that many sites. A null text stays null
    and has no lines. Ids may be null or repeat, and repeated rows stay repeated. Columns named
    like the two counts are replaced, and an empty table gives no rows.
    """
    key = row_key(id_column, column(text_column))
    widespread = find_boilerplate_lines(
        docs, min_sites, text_column, site_column
    ).select("line_hash")
    places = _hash_lines(docs, text_column, key)
    cuts = (
        join_lookup(
            places,
            materialize_to_parquet(widespread),
            ["line_hash"],
            "row_key",
            how="semi",
        )
        .groupBy("row_key")
        .agg(collect_set("position").alias("cuts"))
    )
    rows = join_lookup(
        pack_row(docs, key),
        materialize_to_parquet(cuts),
        ["row_key"],
        spread_by="row_key",
    )
    text = col("row")[text_column]
    remaining = when(isnull("cuts"), text).otherwise(_drop_lines(text, col("cuts")))
    return unpack_row(
        rows,
        **{text_column: remaining},
        n_lines=coalesce(array_size(_split_lines(text)), lit(0)),
        n_removed=coalesce(array_size("cuts"), lit(0)),
    )


def _drop_lines(text: Column, positions: Column) -> Column:
    """The text less some lines. As a lambda's argument, they are split once and not per line."""

    def rejoined(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(kept, lambda position: lines[position]), "\n")

    return transform(array(_split_lines(text)), rejoined)[0]


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(docs: DataFrame, text_column: str, owner: Column) -> DataFrame:
    """``owner``, ``position`` and ``line_hash`` of each line that is not blank."""
    split = docs.select(owner, _split_lines(column(text_column)).alias("lines"))
    lines = split.select(split[0], posexplode_outer("lines").alias("position", "line"))
    trimmed = lines.withColumn("line", btrim("line", lit(TRIM_CHARS))).filter(
        "line != ''"
    )
    return trimmed.withColumn("line_hash", xxhash64("line")).drop("line")
