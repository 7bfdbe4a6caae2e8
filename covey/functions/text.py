"""Column expressions that parse prices, dates and timestamps from strings.

Malformed input returns null instead of raising an error. Results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    hour,
    lit,
    minute,
    regexp_extract,
    regexp_replace,
    replace,
    second,
    to_date,
    trim,
    unix_date,
    when,
)

# Supported formats: plain decimals, M/d/yyyy with an optional H:mm, yyyy-MM-dd with an optional HH:mm:ss.
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_MONTH_FIRST_DATE = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SHORT_TIME = r"[0-9]{1,2}:[0-9]{2}"
_FULL_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DAY_LABEL = r"\AD-([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"

_SECONDS_PER_DAY = 86_400


def is_blank(text: Column | str) -> Column:
    """Return true for strings that are null, empty or contain only spaces."""
    return coalesce(trim(text), lit("")) == ""


def parse_currency(text: Column | str) -> Column:
    """Parse a currency string into a double, e.g. ``' $1,234.50'`` becomes 1234.5."""
    cleaned = replace(replace(trim(text), lit("$")), lit(","))
    return when(_matches_fully(cleaned, _DECIMAL), cleaned.try_cast("double"))


def parse_date(text: Column | str) -> Column:
    """Parse a valid date in ``M/d/yyyy`` or ``yyyy-MM-dd`` format."""
    return _parse_calendar_text(text, f"{_MONTH_FIRST_DATE}|{_ISO_DATE}", "date")


def parse_datetime(text: Column | str) -> Column:
    """Parse a valid timestamp in ``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return _parse_calendar_text(
        text,
        f"{_MONTH_FIRST_DATE} {_SHORT_TIME}|{_ISO_DATE} {_FULL_TIME}",
        "timestamp_ntz",
    )


def parse_day_label(text: Column | str) -> Column:
    """Parse a valid date in ``D-d/M/yy`` format. Years below 69 map to 20yy and the rest to 19yy."""
    day, month, year = (
        regexp_extract(trim(text), _DAY_LABEL, group).try_cast("int")
        for group in (1, 2, 3)
    )
    full_year = year + when(year < 69, 2000).otherwise(1900)
    return concat(full_year, lit("-"), month, lit("-"), day).try_cast("date")


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return ``day_no`` (day of month) and ``month_no`` expressions for use with ``withColumns``."""
    return {"day_no": dayofmonth(date), "month_no": F.month(date)}


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to Unix epoch seconds, rounding down."""
    seconds_of_day = hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
    return (
        unix_date(to_date(timestamp)).cast("long") * _SECONDS_PER_DAY + seconds_of_day
    )


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _parse_calendar_text(text: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    normalized = regexp_replace(trimmed, _MONTH_FIRST_DATE, "$3-$1-$2")
    return when(_matches_fully(trimmed, pattern), normalized.try_cast(data_type))
