"""Extract the main text of web pages by removing boilerplate repeated within a host.

A host's pages are concatenated into one token stream, and a suffix array finds the long n-grams
that occur on multiple pages. Large hosts are split into shards of bounded size, and each n-gram's
page count is summed across shards in two passes. The first aggregates by a short hash prefix, which
is cheap to shuffle and can only overcount. The second aggregates the remaining candidates by full
hash. Sharding therefore does not change the result.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    length,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm.block_choice import (
    MOST_PAGES,
    NEARLY_ALL_PAGES,
    SOME_PAGES,
    ScoredBlock,
    main_text_of,
)
from tabwright.llm.html_blocks import Block, extract_blocks
from tabwright.llm.shard_counts import (
    EMPTY_PACKED_COUNTS,
    PACKED_COUNTS_SCHEMA,
    HashCounts,
    deserialize_counts,
    aggregate_host_counts,
    serialize_counts,
)
from tabwright.llm.suffix_array import count_distinct_pages, find_shared_ngrams
from tabwright.llm.support.arrays import (
    encode_words,
    flatten,
    lengths_to_offsets,
    segment_sums,
    text_chunks,
    window_hashes,
)
from tabwright.llm.support.rows import text_or_empty
from tabwright.operators.lookup import join_lookup
from tabwright.sources.scratch import materialize_to_parquet

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
RESULT_TYPE = pa.struct({"text": pa.string(), "repeated_chars": pa.int64()})
# Sentinel tokens for block boundaries. Block text never contains these whitespace characters.
BLOCK_START, BLOCK_END = "\t", "\n"

# Prefix bits added to the bit length of the host's size in bytes, to keep collisions rare.
EXTRA_PREFIX_BITS = 2

NEARLY_ALL_SHARE, NEARLY_ALL_MIN_PAGES = 0.8, 4
# A block's repetition level is the highest level reached by at least this fraction of its tokens.
COVERAGE_THRESHOLD = 0.7


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for detecting repeated text.

    An n-gram of ``run_tokens`` tokens is repeated if it occurs on at least ``min_pages`` distinct
    pages of a host, regardless of host size. Tokens are words and block start and end markers.
    """

    run_tokens: int = 8
    min_pages: int = 2

    def pages_needed(self, host_pages: int) -> list[int]:
        """Return the minimum page counts for the "some", "most" and "nearly all" levels."""
        some = self.min_pages
        nearly_all = max(NEARLY_ALL_MIN_PAGES, math.ceil(NEARLY_ALL_SHARE * host_pages))
        return [some, max(some, host_pages // 2 + 1), max(some, nearly_all)]


def extract_main_text(
    pages: DataFrame,
    config: RepetitionConfig = RepetitionConfig(),
    shard_bytes: int = 4 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main ``text``, ``n_chars`` and ``repeated_chars``.

    The text consists of the retained blocks in page order, separated by two newlines, with
    character references decoded and whitespace collapsed to single spaces. ``repeated_chars``
    counts the visible characters that were removed and are repeated on the host.

    Repeated blocks are removed using a threshold that depends on the markup. Blocks marked as
    menus, ads, comments and similar need no repetition, while blocks marked as the article must
    occur on nearly all pages. Without such markup, the element with the most unique text is treated
    as the article, and its blocks are removed if they occur on most pages. A page therefore keeps
    its text even if the article is quoted or duplicated elsewhere.

    Null HTML is treated as empty and yields empty text. A page whose URL has no host is processed
    on its own. Ids may be null; duplicate rows count as one page and each receive the result. Pages
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    pages_df = pages.select(
        column(id_column).alias("id"),
        column(url_column).cast("string").alias("url"),
        text_or_empty(html_column).alias("html"),
    ).withColumn("page", xxhash64("id", "url", "html"))
    host = lower(regexp_extract("url", HOST_PATTERN, 1))
    pages_df = pages_df.withColumn(
        "host", when(host != "", xxhash64(host)).otherwise(col("page"))
    )
    pages_df = join_lookup(
        pages_df, _find_large_hosts(pages_df, shard_bytes), ["host"], "page"
    )
    pages_df = pages_df.fillna({"shards": 1}).withColumn(
        "shard", pmod("page", "shards")
    )
    schema = f"{pages_df.drop('html').schema.toDDL()}, blocks binary"
    # All three passes reuse this shuffle.
    shards = (
        pages_df.mapInArrow(_parse_pages, schema)
        .repartition("host", "shard")
        .groupBy("host", "shard")
    )

    repeated_df = _find_repeated_ngrams(shards, config, shard_bytes)
    extracted_df = shards.cogroup(repeated_df.groupBy("host", "shard")).applyInArrow(
        lambda shard, repeated_ngrams: _extract_shard_text(
            config, shard, repeated_ngrams
        ),
        f"{pages_df.select('id', 'url').schema.toDDL()}, text string, repeated_chars long",
    )
    return extracted_df.select(
        col("id").alias(id_column),
        col("url").alias(url_column),
        "text",
        length("text").cast("long").alias("n_chars"),
        "repeated_chars",
    )


def _find_large_hosts(pages_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the hosts that need multiple ``shards``, with their distinct page counts."""
    n_shards = least(floor(F.sum("bytes") / shard_bytes) + 1, F.count("*"))
    return materialize_to_parquet(
        pages_df.select("host", "page", octet_length("html").alias("bytes"))
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("host_pages"), n_shards.alias("shards"))
        .filter("shards > 1")
    )


class _TokenStream:
    """A shard's pages as one token stream, with the hash of the n-gram starting at each token."""

    def __init__(self, shard: pa.Table, ngram_size: int):
        pages = [
            json.loads(zlib.decompress(page)) for page in shard["blocks"].to_pylist()
        ]
        self.blocks = [Block(*block) for page in pages for block in page]
        self.page_offsets = lengths_to_offsets([len(page) for page in pages])
        self.run_tokens = ngram_size
        texts = pa.array([block.text for block in self.blocks], pa.string())
        delimited = pc.binary_join_element_wise(BLOCK_START, texts, BLOCK_END, " ")
        tokens, self.block_offsets = flatten(pc.split_pattern(delimited, " "))
        self.codes, hashes = encode_words(tokens)
        self.runs = window_hashes(np.pad(hashes, (0, ngram_size - 1)), ngram_size)

        distinct_pages, page_indices = np.unique(
            shard["page"].to_numpy(), return_inverse=True
        )
        page_bounds = self.block_offsets[self.page_offsets]
        fits_in_page = np.arange(len(hashes)) + ngram_size <= np.repeat(
            page_bounds[1:], np.diff(page_bounds)
        )
        self.pages = np.where(
            fits_in_page, np.repeat(page_indices, np.diff(page_bounds)), -1
        )
        self.host_pages = pc.max(shard["host_pages"]).as_py() or len(distinct_pages)

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in ``ngrams``."""
        ngram_indices = (
            pc.index_in(self.runs, pa.array(ngrams)).fill_null(-1).to_numpy()
        )
        starts = np.flatnonzero((ngram_indices >= 0) & (self.pages >= 0))
        return starts, ngram_indices[starts]

    def count(self, ngrams: np.ndarray) -> HashCounts:
        """Count the distinct pages in the shard that contain each n-gram."""
        starts, ngram_indices = self.find(ngrams)
        return HashCounts(
            ngrams, count_distinct_pages(ngram_indices, self.pages[starts], len(ngrams))
        )

    def shared(self, min_pages: int) -> HashCounts:
        """Return page counts for the n-grams on at least ``min_pages`` pages of the shard."""
        starts = find_shared_ngrams(self.codes, self.pages, self.run_tokens, min_pages)
        return self.count(self.runs[starts])


def _find_repeated_ngrams(
    shards: GroupedData, config: RepetitionConfig, shard_bytes: int
) -> DataFrame:
    """For each shard of a large host, return packed counts of its n-grams repeated on the host."""
    prefix_counts_df = shards.applyInArrow(
        lambda shard: _count_candidate_ngrams(config, shard_bytes, shard),
        PACKED_COUNTS_SCHEMA,
    )
    candidates_df = aggregate_host_counts(prefix_counts_df, config.min_pages)
    ngram_counts_df = shards.cogroup(
        candidates_df.groupBy("host", "shard")
    ).applyInArrow(
        lambda shard, candidates: _count(config, shard_bytes, shard, candidates),
        PACKED_COUNTS_SCHEMA,
    )
    return aggregate_host_counts(ngram_counts_df, config.min_pages)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["html"])
    ):
        blocks = pa.array(
            map(_serialize_blocks, sub_batch["html"].to_pylist()), pa.binary()
        )
        yield sub_batch.drop_columns("html").append_column("blocks", blocks)


def _serialize_blocks(page: str) -> bytes:
    """Extract and serialize the page's blocks, compressed because they dominate shuffle size."""
    return zlib.compress(json.dumps(extract_blocks(page), ensure_ascii=False).encode())


def _is_single_shard_host(shard: pa.Table) -> bool:
    return shard["shards"][0].as_py() == 1


def _prefix_bits(shard: pa.Table, shard_bytes: int) -> int:
    return (shard["shards"][0].as_py() * shard_bytes).bit_length() + EXTRA_PREFIX_BITS


def _count_candidate_ngrams(
    config: RepetitionConfig, shard_bytes: int, shard: pa.Table
) -> pa.Table:
    """Return the page count of every n-gram in the shard, keyed by hash prefix."""
    if _is_single_shard_host(shard):
        return EMPTY_PACKED_COUNTS
    ngrams, page_counts = _TokenStream(shard, config.run_tokens).shared(min_pages=1)
    prefix_bits = _prefix_bits(shard, shard_bytes)
    return serialize_counts(
        shard, HashCounts(ngrams >> (64 - prefix_bits), page_counts), prefix_bits
    )


def _count(
    config: RepetitionConfig, shard_bytes: int, shard: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return page counts for the shard's n-grams whose hash prefix meets the host threshold."""
    if not len(candidates):
        return EMPTY_PACKED_COUNTS
    stream = _TokenStream(shard, config.run_tokens)
    prefixes = stream.runs >> (64 - _prefix_bits(shard, shard_bytes))
    ngrams = pc.filter(
        stream.runs, pc.is_in(prefixes, pa.array(deserialize_counts(candidates).hashes))
    )
    return serialize_counts(shard, stream.count(ngrams.unique().to_numpy()))


def _extract_shard_text(
    config: RepetitionConfig, shard: pa.Table, repeated_ngrams: pa.Table
) -> pa.Table:
    """Extract the main text of each page in the shard."""
    pages = _score_page_blocks(config, shard, repeated_ngrams)
    results = pa.array(map(main_text_of, pages), RESULT_TYPE).flatten()
    return pa.table(
        [shard["id"], shard["url"], *results], ["id", "url", *RESULT_TYPE.names]
    )


def _score_page_blocks(
    config: RepetitionConfig, shard: pa.Table, repeated_ngrams: pa.Table
) -> list[list[ScoredBlock]]:
    """Return each page's blocks, scored by how much of them the host's repeated n-grams cover."""
    stream = _TokenStream(shard, config.run_tokens)
    thresholds = config.pages_needed(stream.host_pages)
    ngrams, page_counts = (
        stream.shared(thresholds[0])
        if _is_single_shard_host(shard)
        else deserialize_counts(repeated_ngrams)
    )
    starts, ngram_indices = stream.find(ngrams)
    match_page_counts = page_counts[ngram_indices]
    token_page_counts = np.zeros(len(stream.runs), np.int64)
    offsets = stream.block_offsets
    for shift in range(config.run_tokens):
        token_page_counts[starts + shift] = np.maximum(
            token_page_counts[starts + shift], match_page_counts
        )
    token_levels = np.searchsorted(thresholds, token_page_counts, side="right")
    block_levels = sum(
        segment_sums(token_levels >= level, offsets)
        >= COVERAGE_THRESHOLD * np.diff(offsets)
        for level in (SOME_PAGES, MOST_PAGES, NEARLY_ALL_PAGES)
    )
    passage_ids = np.cumsum(~np.isin(offsets[:-1] - config.run_tokens // 2, starts))
    word_slices = (
        slice(start + 1, end - 1) for start, end in pairwise(offsets.tolist())
    )
    block_stats = zip(
        stream.blocks, block_levels.tolist(), word_slices, passage_ids.tolist()
    )
    blocks = [
        ScoredBlock(
            *block,
            level,
            token_levels[word_slice],
            token_page_counts[word_slice],
            passage_id,
        )
        for block, level, word_slice, passage_id in block_stats
    ]
    return [blocks[start:end] for start, end in pairwise(stream.page_offsets.tolist())]
