"""Mix sources to target weights, where a document may belong to several sources.

Word counts are aggregated by pattern, the set of sources a document belongs to. A min-cost flow
allocates each pattern's words to its sources. The pattern's documents are then put in a seeded
order, and the sources fill their quotas from it in turn, over as many epochs as needed. The order
is hash-partitioned into segments (the ``stretch`` column). Documents are assigned individually only
in segments that contain a cut point, where a source's quota ends. All other documents derive their
copies from their segment, so the text is never shuffled.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tabwright.functions.columns import column
from tabwright.llm.quotas import Source, compute_capped_targets, min_cost_max_flow
from tabwright.llm.support.rows import pack_row, row_key, unpack_row
from tabwright.operators.lookup import join_lookup
from tabwright.sources.scratch import materialize_to_parquet
from tabwright.sources.tables import create_small_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
STRETCH_DOCUMENTS = 4096
PATTERN_LAYOUT_SCHEMA = """pattern string, pattern_words long, stretches long,
    ends array<struct<source string, end long>>"""
REPORT_SCHEMA = (
    "source string, source_size long, weight double, target double, routed long"
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` is the input plus each row's ``size`` in words, its number of ``copies`` in the
    mix and the source each copy is ``credited`` to. ``sources`` reports each source's
    ``source_size``, ``weight``, ``target`` and the words ``routed`` to it. ``routed`` is below
    target only when the targets of overlapping sources cannot all be met.
    """

    documents: DataFrame
    sources: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed corpus, with each input row appearing ``copies`` times."""
        exploded_df = pack_row(self.documents, explode("credited"))
        return unpack_row(exploded_df).drop("size", "copies", "credited")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_patterns: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, with up to ``max_copies`` per document.

    The source column is a string or an array of strings. ``weights`` maps sources to weights
    (default 0), or is a callable that builds that mapping from the sources sorted by code point,
    nulls last. Each target is capped at ``max_copies`` times the source's size. Documents are never
    split, so each pattern's allocation to a source may be off by up to half a document. Raises
    ``ValueError`` if there are more than ``max_patterns`` source combinations.

    Null counts as a source, while an empty array means no source. Text that is null or has no words
    has size 0 and is never sampled. Ids may be null or duplicated; duplicate rows all count and get
    the same copies. The result depends only on the rows and the seed. Input columns with the same
    names as the added columns are overwritten, and empty input returns no rows.
    """
    spark = docs.sparkSession
    text = column(text_column)
    pattern = _source_pattern(docs, source_column)
    key_columns = row_key(id_column, text, pattern), pattern.alias("pattern")
    sizes_df = materialize_to_parquet(
        docs.select(*key_columns, _word_count(text).alias("size"))
    )
    pattern_totals_df = sizes_df.groupBy("pattern").agg(F.sum("size"), count("*"))
    totals = sorted(pattern_totals_df.take(max_patterns + 1))
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} combinations of sources"
        )

    flows, report = _allocate_words(
        {name: n_words for name, n_words, _ in totals}, weights, share, max_copies
    )
    layouts = [
        (
            name,
            n_words,
            math.ceil(n_rows / STRETCH_DOCUMENTS),
            _source_end_offsets(flows[name]),
        )
        for name, n_words, n_rows in totals
    ]
    layouts = create_small_df(spark, layouts, PATTERN_LAYOUT_SCHEMA)
    segmented_df = _assign_segments(sizes_df, layouts, seed)
    cuts_df = materialize_to_parquet(_find_cut_points(segmented_df, layouts))
    assignments_df = materialize_to_parquet(
        _assign_cut_segments(segmented_df, cuts_df, max_copies)
    )

    pattern_cuts_df = cuts_df.groupBy("pattern").agg(
        expr("sort_array(collect_list(cut)) AS cuts")
    )
    packed_df = _assign_segments(
        pack_row(docs, *key_columns),
        layouts.join(pattern_cuts_df, "pattern", "left"),
        seed,
    )
    text = col("row")[text_column]
    credited = coalesce(
        "chosen",
        when(text.rlike(WORD_PATTERN), _sources_for_uncut_segment(max_copies)),
        array(),
    )
    packed_df = join_lookup(
        packed_df, assignments_df, ["row_key"], "row_key"
    ).withColumn("credited", credited)
    added_columns = {
        "size": _word_count(text),
        "copies": F.size("credited"),
        "credited": col("credited"),
    }
    return MixPlan(
        unpack_row(packed_df, **added_columns),
        create_small_df(spark, report, REPORT_SCHEMA),
    )


def _word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _source_pattern(docs: DataFrame, source_column: str) -> Column:
    """Encode each row's sources as a sorted, deduplicated JSON array."""
    sources = column(source_column)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        sources = array(sources)
    sources = coalesce(sources.cast("array<string>"), expr("array(string(NULL))"))
    return to_json(array_sort(array_distinct(sources)))


def _allocate_words(
    words_by_pattern: dict[str, int],
    weights: Mapping | Callable,
    share: float,
    max_copies: int,
) -> tuple[dict[str, Counter], list[tuple]]:
    """Return the word counts allocated from each pattern to each source, and the report rows."""
    pattern_sizes = {
        tuple(json.loads(pattern)): size for pattern, size in words_by_pattern.items()
    }
    source_sizes, routed = Counter(), Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = weights(sources) if callable(weights) else weights
    limits = {source: max_copies * source_sizes[source] for source in sources}
    targets = compute_capped_targets(
        limits, weights, share * sum(pattern_sizes.values())
    )
    flows = min_cost_max_flow(
        pattern_sizes,
        {source: round(targets[source]) for source in sources},
        max_copies,
    )
    for flow in flows.values():
        routed.update(flow)
    report = [
        (
            name,
            source_sizes[name],
            float(weights.get(name, 0)),
            targets[name],
            routed[name],
        )
        for name in sources
    ]
    return dict(zip(words_by_pattern, flows.values())), report


def _source_end_offsets(flow: Counter) -> list[tuple[Source, int]]:
    """Return the word offset, cumulative across epochs, at which each source's quota ends."""
    return list(zip(flow, accumulate(flow.values())))


def _assign_segments(rows: DataFrame, layouts: DataFrame, seed: int) -> DataFrame:
    """Add each row's pattern layout, segment (``stretch``) and ``order`` within the segment."""
    return (
        rows.join(broadcast(layouts), "pattern", "left")
        .withColumn("order", xxhash64(lit(seed), "row_key"))
        .withColumn("stretch", pmod("order", "stretches"))
    )


def _find_cut_points(segmented_df: DataFrame, layouts: DataFrame) -> DataFrame:
    """Find each quota's last segment, the word count ``before`` it and its index across epochs."""
    cumulative_window = Window.partitionBy("pattern").orderBy("stretch")
    segment_index_expr = "(end - 1) DIV pattern_words * stretches + stretch"
    return (
        segmented_df.groupBy("pattern", "stretch")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(cumulative_window) - col("words"))
        .join(broadcast(layouts.selectExpr("*", "inline(ends)")), "pattern")
        .filter("(end - 1) % pattern_words - before BETWEEN 0 AND words - 1")
        .selectExpr(
            "pattern",
            "stretch",
            "before",
            f"(end, {segment_index_expr} AS number, source) AS cut",
        )
    )


def _sources_for_uncut_segment(max_copies: int) -> Column:
    """For a segment with no cut point, select the first source that ends after it in each epoch."""
    later_cuts_expr = "filter(cuts, cut -> cut.number > lap * stretches + stretch)"
    epochs_expr = f"sequence(0, {max_copies - 1})"
    return expr(
        f"flatten(transform({epochs_expr}, lap -> slice({later_cuts_expr}.source, 1, 1)))"
    )


def _assign_cut_segments(
    segmented_df: DataFrame, cuts_df: DataFrame, max_copies: int
) -> DataFrame:
    """Return ``row_key`` and the ``chosen`` sources for each row in a segment with a cut point."""
    segment_keys = ["pattern", "stretch"]
    return (
        segmented_df.join(broadcast(cuts_df.drop("cut").distinct()), segment_keys)
        .groupBy(*segment_keys, "pattern_words", "ends", "before", "order", "row_key")
        .agg(F.sum("size").alias("words"))
        .groupBy(*segment_keys)
        .applyInArrow(
            lambda rows: _assign_segment_rows(rows, max_copies),
            f"{segmented_df.select('row_key').schema.toDDL()}, chosen array<string>",
        )
    )


def _assign_segment_rows(segment: pa.Table, max_copies: int) -> pa.Table:
    """In each epoch, assign the segment's rows to each source up to that source's end offset."""
    segment = segment.sort_by("order")
    layout = segment.slice(0, 1).to_pylist()[0]
    word_counts = segment["words"].to_numpy()
    chosen = [[] for _ in word_counts]
    for epoch in range(max_copies):
        start = epoch * layout["pattern_words"] + layout["before"]
        is_available = word_counts > 0
        for source_end in layout["ends"]:
            for row in _fill_quota(
                word_counts,
                is_available,
                source_end["end"] - start - word_counts[~is_available].sum(),
            ):
                chosen[row].append(source_end["source"])
    sources = pa.array(chosen, pa.list_(pa.string()))
    return segment.select(["row_key"]).append_column("chosen", sources)


def _fill_quota(
    word_counts: np.ndarray, is_available: np.ndarray, remaining: int
) -> list[int]:
    """Greedily select the available rows that fit the quota, in order.

    Also select the smallest leftover row if that brings the total closer to the quota. Updates
    ``is_available`` in place.
    """
    selected = []
    for row in np.flatnonzero(is_available & (word_counts <= remaining)):
        if word_counts[row] <= remaining:
            selected.append(row)
            remaining -= word_counts[row]
    is_available[selected] = False
    if len(candidates := np.flatnonzero(is_available & (word_counts < 2 * remaining))):
        selected.append(candidates[word_counts[candidates].argmin()])
        is_available[selected[-1]] = False
    return selected
