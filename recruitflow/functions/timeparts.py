"""Time expressions that do not depend on the session time zone.

Hourly buckets and dates are always UTC, whatever `spark.sql.session.timeZone`
a caller runs with, so the same event lands in the same bucket on every cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600

# Wire and export formats, as Spark datetime patterns.
WIRE_TS_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Date-time text in the dimension exports: ISO with an optional 1-6 digit fraction, or month-first.
ISO_TS_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_FRACTION_TS_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}$"
MONTH_FIRST_TS_REGEX = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"

# Start value of the load cursor when the fact holds no rows yet.
INITIAL_MARK = dt.datetime(1998, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / _DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return (F.pmod(F.unix_seconds(col_(ts)), F.lit(_DAY)) / _HOUR).cast("int")


def utc_hour_start(ts) -> Column:
    """The timestamp cut to the start of its UTC hour."""
    secs = F.unix_seconds(col_(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(_HOUR)))


def to_second(ts) -> Column:
    """Drops the fraction of a second (never rounds up)."""
    return F.date_trunc("second", col_(ts))


def parse_utc(text, pattern: str) -> Column:
    """Parses text in the given pattern as a UTC time; null when it does not parse."""
    return F.try_to_timestamp(F.concat(col_(text), F.lit(" +00:00")), F.lit(pattern + " XXX"))


def parse_wire_ts(text) -> Column:
    """Parses the wire format 'yyyy-MM-dd HH:mm:ss' exactly, as UTC; null otherwise."""
    t = col_(text)
    return F.when(t.rlike(ISO_TS_REGEX), parse_utc(t, WIRE_TS_PATTERN))


def parse_export_datetime(text) -> Column:
    """Parses the mixed date-time text of the dimension exports as UTC.

    Accepts exactly 'yyyy-MM-dd HH:mm:ss', the same with a 1-6 digit fraction, or
    'M/d/yyyy H:mm'. Anything else (time fragments such as '42:14.4') gives null.
    """
    t = col_(text)
    return (
        F.when(t.rlike(ISO_TS_REGEX), parse_utc(t, WIRE_TS_PATTERN))
        .when(t.rlike(ISO_FRACTION_TS_REGEX), parse_utc(t, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        .when(t.rlike(MONTH_FIRST_TS_REGEX), parse_utc(t, "M/d/yyyy H:mm"))
    )


def format_wire_ts(ts) -> Column:
    """Renders a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, dropping the fraction."""
    t = col_(ts)
    secs = F.unix_seconds(t)
    day = F.date_from_unix_date(F.floor(secs / _DAY).cast("int"))
    sod = F.pmod(secs, F.lit(_DAY))
    return F.when(t.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / _HOUR).cast("int"),
        (F.pmod(sod, F.lit(_HOUR)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    ))


def mark_literal(value: dt.datetime | None) -> Column:
    """A timestamp literal for a mark collected from a one-row aggregate."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def from_micros(micros: int | None) -> dt.datetime | None:
    """A UTC datetime from Unix microseconds collected off a one-row aggregate."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def after_mark_second(ts, mark: dt.datetime) -> Column:
    """`ts` cut to the second is strictly after `mark`.

    Written as `ts >= floor_to_second(mark) + 1 s`, which selects the same rows as
    comparing truncated times but is a plain comparison Parquet can push down.
    """
    if mark.tzinfo is None:
        mark = mark.replace(tzinfo=dt.timezone.utc)
    bound = mark.replace(microsecond=0) + dt.timedelta(seconds=1)
    return col_(ts) >= mark_literal(bound)


def at_or_before_mark_second(ts, mark: dt.datetime) -> Column:
    """`ts` cut to the second is at or before `mark` cut to the second."""
    if mark.tzinfo is None:
        mark = mark.replace(tzinfo=dt.timezone.utc)
    bound = mark.replace(microsecond=0) + dt.timedelta(seconds=1)
    return col_(ts) < mark_literal(bound)
