"""Parse timezone-naive timestamps from strings and derive date features from them."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    current_date,
    dayofmonth,
    dayofyear,
    get,
    hour,
    last_day,
    lit,
    minute,
    month,
    second,
    weekday,
    when,
    year,
)

ISO_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
# Supported format fields, ordered from year to second, mapped to (regex, default value).
FORMAT_FIELDS = {
    "yyyy": (r"(?!0000)\d{4}", "1970"),
    "MM": (r"\d\d", "01"),
    "dd": (r"\d\d", "01"),
    "HH": (r"[01]\d|2[0-3]", "00"),
    "mm": (r"[0-5]\d", "00"),
    "ss": (r"[0-5]\d", "00"),
}
# Matches a quoted literal, a run of the same letter, or any other character.
FORMAT_TOKEN_PATTERN = re.compile(r"'([^']+)'|(([A-Za-z])\3*)|(.)", re.DOTALL)
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def parse_timestamp(text: Column, formats: Sequence[str] = ISO_FORMATS) -> Column:
    """Parse to ``timestamp_ntz`` with the first format that fully matches and gives a valid date.

    Returns null if there is no such format. Formats may contain yyyy, MM, dd, HH, mm, ss,
    punctuation and single-quoted literals.
    """
    return coalesce(*(_parse_with_format(text, fmt) for fmt in formats))


def is_invalid_timestamp(text: Column, formats: Sequence[str] = ISO_FORMATS) -> Column:
    """Return true for non-null, non-empty text that cannot be parsed as a timestamp."""
    return text.isNotNull() & (text != "") & parse_timestamp(text, formats).isNull()


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return date and time parts by name, independent of the session time zone and locale."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "day_name": get(lit(DAY_NAMES), weekday(timestamp)),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
        "second": second(timestamp),
        "day_of_year": dayofyear(timestamp),
        "days_in_month": dayofmonth(last_day(timestamp)),
    }


def elapsed_fields(timestamp: Column, as_of: date | None = None) -> dict[str, Column]:
    """Count calendar years and months up to ``as_of`` (default today), ignoring day of month."""
    end = current_date() if as_of is None else lit(as_of)
    years = year(end) - year(timestamp)
    return {"year_diff": years, "month_diff": calendar_months_between(timestamp, end)}


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def _parse_with_format(text: Column, timestamp_format: str) -> Column:
    """Validate the text with a regex, then rewrite it in ISO format and cast it.

    Spark's built-in datetime patterns are avoided because they either raise or need a time zone.
    """
    regex = ""
    offset = 0
    values = {name: lit(default) for name, (_, default) in FORMAT_FIELDS.items()}
    for literal, field, _, separator in FORMAT_TOKEN_PATTERN.findall(timestamp_format):
        if not field:
            regex += re.escape(literal or separator)
        elif field in FORMAT_FIELDS:
            regex += f"(?:{FORMAT_FIELDS[field][0]})"
            values[field] = text.substr(offset + 1, len(field))
        else:
            raise ValueError(f"{field!r} in {timestamp_format!r} is not a known field")
        offset += len(literal or field or separator)
    parts = list(values.values())
    iso = concat_ws(" ", concat_ws("-", *parts[:3]), concat_ws(":", *parts[3:]))
    return when(text.rlike(rf"\A{regex}\z"), iso.try_cast("timestamp_ntz"))
