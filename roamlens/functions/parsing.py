"""Strict string parsers. Surrounding spaces are trimmed, and invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
    when,
)

# ISO 8601 date and time, with optional fractional seconds and an optional offset of up to 18 hours.
_DATETIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_FRACTION_PATTERN = r"\.[0-9]{1,9}"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_DECIMAL_PATTERN = r"[+-]?[0-9]+(?:[.,][0-9]+)?"


def _match_or_null(text: Column | str, pattern: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)


def has_text(text: Column | str) -> Column:
    """True if the value is non-empty after trimming spaces."""
    return trim(text) != ""


def parse_id(text: Column | str, max_digits: int | None = None) -> Column:
    """Parse ASCII digits as a bigint, returning null on overflow. Leading zeros are allowed."""
    return _match_or_null(text, f"[0-9]{{1,{max_digits or ''}}}").try_cast("long")


def parse_degrees(text: Column | str, limit: float) -> Column:
    """Parse plain decimal degrees in `[-limit, limit]`, with a comma or point as the separator."""
    degrees = translate(_match_or_null(text, _DECIMAL_PATTERN), ",", ".").try_cast(
        "double"
    )
    return when(F.abs(degrees) <= limit, degrees)


def parse_utc_time(text: Column | str) -> Column:
    """Parse ISO 8601 to a UTC `timestamp_ntz`, truncated to microseconds. No offset means UTC."""
    valid_text = _match_or_null(
        text, f"{_DATETIME_PATTERN}(?:{_FRACTION_PATTERN})?(?:{_UTC_OFFSET_PATTERN})?"
    )
    local_ts = regexp_replace(valid_text, f"(?:{_UTC_OFFSET_PATTERN})$", "").try_cast(
        "timestamp_ntz"
    )
    offset = regexp_substr(trim(text), lit("[+-][0-9]{2}:[0-9]{2}$"))
    return local_ts - coalesce(offset, lit("00:00")).try_cast("interval hour to minute")
