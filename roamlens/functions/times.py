"""Date and time helpers for UTC `timestamp_ntz` columns, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_of(ts: Column | str = "event_ts") -> Column:
    return _column(ts).cast("date")


def week_start(ts: Column | str = "event_ts") -> Column:
    """Return the Monday of the week containing the timestamp."""
    return trunc(day_of(ts), "week")


def week_number(ts: Column | str = "event_ts") -> Column:
    """Return an integer week key for partition paths. Null maps to 0, which is not a Monday."""
    return zeroifnull(unix_date(week_start(ts)))


def month_start(ts: Column | str = "event_ts") -> Column:
    return trunc(day_of(ts), "month")


def time_slot(ts: Column | str, duration: timedelta) -> Column:
    """Return the timestamp's bucket index. Buckets that evenly divide a day align to midnight."""
    elapsed = _column(ts) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(elapsed.cast("long") / duration.total_seconds())


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((_column(end) - _column(start)).cast("decimal(19,6)") * 1_000_000).cast(
        "long"
    )


def utc_ntz_to_timestamp(ts: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the type required for watermarks."""
    return timestamp_micros(micros_between(expr(_EPOCH), ts))


def timestamp_to_utc_ntz(ts: Column | str) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`. Inverse of `utc_ntz_to_timestamp`."""
    return expr(_EPOCH) + unix_micros(ts) * interval_literal(timedelta(microseconds=1))


def utc_to_local_time(ts: Column | str, tz_name: Column | str = "tz_name") -> Column:
    """Convert a UTC timestamp to local time in the given time zone."""
    return convert_timezone(lit("UTC"), _column(tz_name), _column(ts))


def each_day(start: Column, end: Column, step: int = 1) -> Column:
    """Explode the dates from `start` to `end` inclusive. Emits no rows if `end` is earlier."""
    epoch_days = sequence(unix_date(start), unix_date(end), lit(step))
    return explode(when(start <= end, transform(epoch_days, date_from_unix_date)))


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive of both bounds."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, days: int) -> DateRange:
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def spanning(cls, dates: Iterable[date | None]) -> DateRange:
        """Return the range from the earliest to the latest date, or 1970-01-01 if there is none."""
        valid_dates = [day for day in dates if day] or [date(1970, 1, 1)]
        return cls(min(valid_dates), max(valid_dates))

    def before_end(self, days: int) -> date:
        return self.last - timedelta(days=days)

    def contains(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def each_day(self) -> Column:
        return each_day(lit(self.first), lit(self.last))

    def each_week(self) -> Column:
        """Explode into the Monday of every week that overlaps the range."""
        return each_day(week_start(lit(self.first)), lit(self.last), step=7)

    def each_day_between(self, start: Column, end: Column) -> Column:
        """Explode the dates from `start` to `end`, clipped to the range. Null means unbounded."""
        return each_day(greatest(start, lit(self.first)), least(end, lit(self.last)))
