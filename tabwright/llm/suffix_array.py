"""Find token n-grams shared by multiple pages, using a suffix array over the concatenated pages."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of non-negative ``tokens``, in sorted order.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass
    (Larsson and Sadakane, Theoretical Computer Science 2007).
    """
    n_tokens = len(tokens)
    suffix_array = np.arange(n_tokens)
    tied = np.arange(n_tokens)
    ranks = np.append(tokens.astype(np.int64) + 1, 0)
    base = max(n_tokens, ranks.max()) + 1
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = (
            ranks[starts] * base + ranks[np.minimum(starts + prefix_length, n_tokens)]
        )
        key_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[key_order]
        is_first = np.diff(keys[key_order], prepend=-1) != 0
        ranks[starts] = np.maximum.accumulate(np.where(is_first, tied, 0)) + 1
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_length = 2 * prefix_length
    return suffix_array


def find_shared_ngrams(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int, min_pages: int
) -> np.ndarray:
    """Return one start position for each distinct n-gram found on at least ``min_pages`` pages.

    ``page_ids`` holds the page of the n-gram starting at each token, or -1 if it crosses a page
    boundary. Suffixes that begin with the same n-gram are adjacent in the suffix array. A repeat
    longer than ``ngram_size`` is reported as the overlapping n-grams it contains.
    """
    suffix_array = build_suffix_array(tokens)
    suffix_array = suffix_array[page_ids[suffix_array] >= 0]
    repeats = np.arange(1, len(suffix_array))
    for offset in reversed(range(ngram_size)):
        repeats = repeats[
            tokens[suffix_array[repeats] + offset]
            == tokens[suffix_array[repeats - 1] + offset]
        ]
    is_first = np.ones(len(suffix_array), bool)
    is_first[repeats] = False
    starts = suffix_array[is_first]
    return starts[
        count_distinct_pages(
            np.cumsum(is_first) - 1, page_ids[suffix_array], len(starts)
        )
        >= min_pages
    ]


def count_distinct_pages(
    ngram_ids: np.ndarray, page_ids: np.ndarray, n_ngrams: int
) -> np.ndarray:
    """Count the distinct pages per n-gram, given the n-gram id and page id of each occurrence."""
    occurrences = np.sort(ngram_ids.astype(np.int64) << 32 | page_ids)
    return np.bincount(
        occurrences[np.diff(occurrences, prepend=-1) != 0] >> 32, minlength=n_ngrams
    )
