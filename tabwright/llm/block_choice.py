"""Extract a page's main content from blocks scored by how often they repeat across its host."""

from collections import Counter
from itertools import compress
from typing import NamedTuple

import numpy as np

from tabwright.llm.html_blocks import ARTICLE, FURNITURE, MAIN

# Repetition levels ("spread"): how widely an n-gram or block occurs across a host's pages.
UNIQUE, SOME_PAGES, MOST_PAGES, NEARLY_ALL_PAGES = range(4)
# Fewer repeated words than this in a block indicate a common opening or ending, not a template.
MIN_TEMPLATE_WORDS = 6
# Main-content markup is ignored if the unique text outside it is longer than
# OUTSIDE_CHARS + OUTSIDE_FACTOR * the length of the text inside it.
OUTSIDE_FACTOR, OUTSIDE_CHARS = 4, 500


class ScoredBlock(NamedTuple):
    """A text block with its repetition level, plus per-word repetition levels and page counts.

    Adjacent blocks share a ``passage`` if the n-gram spanning their boundary is repeated.
    """

    text: str
    role: int
    kind: int
    start: int
    end: int
    spread: int
    word_spreads: np.ndarray
    word_pages: np.ndarray
    passage: int


def main_text_of(blocks: list[ScoredBlock]) -> tuple[str, int]:
    """Return the page's main text and the character count of the repeated blocks it excludes."""
    main_blocks = _select_main_blocks(blocks)
    text = "\n\n".join(filter(None, map(_strip_template_ngrams, main_blocks)))
    return text, _count_repeated_chars(blocks) - _count_repeated_chars(main_blocks)


def _select_main_blocks(blocks: list[ScoredBlock]) -> list[ScoredBlock]:
    """Select the blocks that make up a page's main text."""
    blocks = [block for block in blocks if block.role != FURNITURE]
    if article := _marked(blocks, ARTICLE):
        return [
            block for block in article if block.spread < NEARLY_ALL_PAGES
        ] or article
    blocks = [
        block for block in _marked(blocks, MAIN) or blocks if block.spread < MOST_PAGES
    ]
    return blocks and _infer_article_blocks(blocks)


def _infer_article_blocks(blocks: list[ScoredBlock]) -> list[ScoredBlock]:
    """Select the element with the most content, plus content blocks up to the last similar element.

    Text repeated on some pages gets half weight, since it may be a duplicated article. Trailing
    text in smaller elements of other kinds is treated as user comments.
    """
    content_chars = _count_content_chars(
        blocks, [block.spread == UNIQUE for block in blocks]
    )
    main_start = max(content_chars, key=content_chars.get)
    main_chars = sum(len(block.text) for block in blocks if block.start == main_start)
    is_content = _flag_content_blocks(blocks, main_start, main_chars)
    content_chars = _count_content_chars(blocks, is_content)
    kinds = {
        block.kind for block in blocks if 2 * content_chars[block.start] >= main_chars
    }
    end = max(block.end for block in blocks if block.kind in kinds)
    return [
        b
        for b, flag in zip(blocks, is_content)
        if b.start == main_start or (flag and b.start < end)
    ]


def _count_content_chars(blocks: list[ScoredBlock], is_content: list[bool]) -> Counter:
    chars = Counter()
    for block, flag in zip(blocks, is_content):
        chars[block.start] += len(block.text) * (1 if flag else 0.5)
    return chars


def _flag_content_blocks(
    blocks: list[ScoredBlock], main_start: int, main_chars: int
) -> list[bool]:
    """Flag blocks that are unique to the page or are other parts of a duplicated article.

    Such parts occur on no more pages than the main element, and either share its passage or belong
    to a passage at least half its length.
    """
    longest = max(
        (b for b in blocks if b.start == main_start), key=lambda block: len(block.text)
    )
    if longest.spread == UNIQUE:
        return [block.spread == UNIQUE for block in blocks]
    main_page_count = np.median(longest.word_pages)
    is_rare = [np.median(block.word_pages) <= main_page_count for block in blocks]
    passage_chars = Counter({longest.passage: main_chars})
    for block in compress(blocks, is_rare):
        passage_chars[block.passage] += len(block.text)
    return [
        block.spread == UNIQUE
        or (rare and 2 * passage_chars[block.passage] >= main_chars)
        for block, rare in zip(blocks, is_rare)
    ]


def _marked(blocks: list[ScoredBlock], role: int) -> list[ScoredBlock]:
    """Return blocks with at least this role, or none if too much unique text lies outside them."""
    marked_blocks = [block for block in blocks if block.role >= role]
    outside_chars = sum(
        len(b.text) for b in blocks if b.role < role and b.spread == UNIQUE
    )
    limit = OUTSIDE_CHARS + OUTSIDE_FACTOR * sum(
        len(block.text) for block in marked_blocks
    )
    return marked_blocks if outside_chars <= limit else []


def _strip_template_ngrams(block: ScoredBlock) -> str:
    """Remove n-grams that occur on nearly all pages, unless the block is in a marked article."""
    is_content = block.word_spreads < NEARLY_ALL_PAGES
    if block.role == ARTICLE or len(is_content) - is_content.sum() < MIN_TEMPLATE_WORDS:
        return block.text
    return " ".join(compress(block.text.split(" "), is_content))


def _count_repeated_chars(blocks: list[ScoredBlock]) -> int:
    return sum(len(block.text) for block in blocks if block.spread > UNIQUE)
