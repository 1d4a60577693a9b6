"""Text feature expressions. Nulls propagate, and input is never trimmed or normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
# Matches a title such as "Mr" or "Dr": ASCII letters between a space and a dot.
TITLE_PATTERN = r" ([A-Za-z]+)\."


def char_count(text: Column) -> Column:
    """Count code points, including spaces and punctuation."""
    return length(text)


def word_count(text: Column) -> Column:
    """Count tokens split on single spaces. Empty tokens count, so an empty string returns 1."""
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


def tokens(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def count_tokens_with_prefix(token_list: Column, prefix: str) -> Column:
    """Count the tokens that start with ``prefix`` (case-sensitive)."""
    return array_size(F.filter(token_list, lambda token: token.startswith(prefix)))


def first_match(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if there is no match."""
    return when(text.rlike(pattern), regexp_extract(text, pattern, 1))


def title(name: Column) -> Column:
    """Extract the title from a name such as ``Lee, Dr. Sam``, or null if there is none."""
    return first_match(name, TITLE_PATTERN)
