import re
import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tabwright.functions import dates, interactions, text
from tests.support import assert_rows_equal, table

ALL_WHITE_SPACE = [c for c in map(chr, range(sys.maxunicode)) if c.isspace()]
# Synthetic names used as test data.
NAMES = [
    "",
    "a  b ",
    "Lee, Dr. Drew",
    "Lee,Dr. dr.\tDr",
    "É. é. Mr.x Mrs.",
    "𠮷川 e\u0301\u200bDr\u180eDr\ufeffDr",
    "Dr".join(ALL_WHITE_SPACE),
    "word " * 50_000 + "Dr. End.",
]


def test_text_functions_match_python(spark):
    name = col("name")
    actual = table(spark, enumerate([*NAMES, None]), "id int, name string").select(
        "id",
        text.char_count(name),
        text.word_count(name),
        text.tokens(name),
        text.count_tokens_with_prefix(text.tokens(name), "Dr"),
        text.title(name),
    )
    expected = [(len(NAMES), None, None, None, None, None)]
    for i, value in enumerate(NAMES):
        prefix_count = sum(token.startswith("Dr") for token in value.split())
        title = next(iter(re.findall(r" ([A-Za-z]+)\.", value)), None)
        expected.append(
            (i, len(value), len(value.split(" ")), value.split(), prefix_count, title)
        )
    assert_rows_equal(actual, expected)


def test_parses_only_valid_timestamps_in_default_formats(spark):
    valid = ["2024-02-29", "2024-03-31 02:30:00", "1582-10-10 23:59:59", "0001-01-01"]
    invalid = [
        *[
            "2023-02-29",
            "0000-01-01",
            "2024-13-01",
            "2024-1-1",
            "2024-01",
            "01/02/2024",
        ],
        *[
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "2024-01-01 10:00",
            "2024-01-01T10:00:00",
        ],
        *[
            " 2024-01-01",
            "2024-01-01\n",
            "2024-01-01 10:00:00Z",
            "٢٠٢٤-٠١-٠١",
            "now",
            " ",
        ],
    ]
    raw = col("raw")
    df = table(spark, zip([*valid, *invalid, "", None]), "raw string")
    assert_rows_equal(
        df.select(raw, dates.parse_timestamp(raw), dates.is_invalid_timestamp(raw)),
        [(value, datetime.fromisoformat(value), False) for value in valid]
        + [(value, None, True) for value in invalid]
        + [("", None, False), (None, None, False)],
    )


def test_parse_timestamp_uses_first_matching_custom_format(spark):
    formats = ["dd.MM.yyyy", "MM.dd.yyyy", "yyyyMMdd'T'HHmm"]
    cases = {
        "01.02.2024": datetime(2024, 2, 1),
        "01.13.2024": datetime(2024, 1, 13),
        "20240331T0230": datetime(2024, 3, 31, 2, 30),
        **dict.fromkeys(["01-02-2024", "1.2.2024", "31.02.2024", "2024-01-01"]),
    }
    df = table(spark, zip(cases), "raw string")
    assert_rows_equal(
        df.select("raw", dates.parse_timestamp(df.raw, formats)), cases.items()
    )
    with pytest.raises(ValueError, match="MMM"):
        dates.parse_timestamp(df.raw, ["dd MMM yyyy"])


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        ("2024-02-29", (2024, 2, 29, "Thursday", 0, 0, 0, 60, 29, 0, -1)),
        ("2023-12-31 23:59:58", (2023, 12, 31, "Sunday", 23, 59, 58, 365, 31, 1, 1)),
        ("2021-03-28 02:30:00", (2021, 3, 28, "Sunday", 2, 30, 0, 87, 31, 3, 34)),
        (None, (None,) * 11),
    ],
)
def test_calendar_and_elapsed_fields(spark, raw, expected):
    timestamp = dates.parse_timestamp(col("raw"))
    fields = dates.calendar_fields(timestamp) | dates.elapsed_fields(
        timestamp, date(2024, 1, 1)
    )
    assert_rows_equal(
        table(spark, [(raw,)], "raw string").select(*fields.values()), [expected]
    )


def test_feature_cross_is_null_for_missing_or_unknown_categories(spark):
    cases = {
        (21.0, "male"): "youngmale",
        (21.5, "male"): "maturemale",
        (50.0, "male"): "seniormale",
        (None, "male"): None,
        (30.0, "Male"): None,
        (30.0, None): None,
    }
    crossed = interactions.cross_features(
        interactions.age_band(col("age")), col("sex"), ["male"]
    )
    actual = table(spark, cases, "age double, sex string").select("*", crossed)
    assert_rows_equal(
        actual, [(*inputs, expected) for inputs, expected in cases.items()]
    )


def test_zero_and_presence_flags(spark):
    n = col("n")
    df = table(spark, zip([0, 2, -1, None]), "n int")
    actual = df.select(n, interactions.zero_flag(n), interactions.presence_flag(n))
    assert_rows_equal(
        actual, [(0, "YES", 1), (2, "NO", 1), (-1, None, 1), (None, None, 0)]
    )
