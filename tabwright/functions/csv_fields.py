"""Parse and format CSV lines. A comma is a delimiter if an even number of quotes precedes it."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Values treated as missing. Matching is case-sensitive and against the entire field.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line ends inside double quotes."""
    return _count_occurrences(line, '"') % 2 == 1


def field_count(line: Column) -> Column:
    """Count the fields in a line. Quotes must be balanced."""
    return _count_occurrences(regexp_replace(line, '"[^"]*+"', ""), ",") + 1


def fields(line: Column) -> Column:
    """Split a line into unquoted fields. Quotes must be balanced."""
    raw = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw, _unquote_field)).otherwise(
        split(line, ",")
    )


def record(values: Iterable[Column]) -> Column:
    """Format values as a CSV record, quoting where needed and writing nulls as empty fields."""
    return concat_ws(
        ",", *(_quote_field(coalesce(col.cast("string"), lit(""))) for col in values)
    )


def _quote_field(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike(r'[,"\r\n]'), quoted).otherwise(field)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))
