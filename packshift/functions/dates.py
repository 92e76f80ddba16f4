"""Date and clock helpers: ISO 8601 parsing, the local clock and run stamps.

Parsing is done with regular expressions and calendar checks on Spark columns
instead of ``try_cast``: a cast accepts ``2026-02``, ``2026-2-6`` and trailing
text, all of which must count as unusable here.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted calendar forms: extended yyyy-MM-dd, basic yyyyMMdd, week date yyyy-Www-d.
_DATE = r"(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2})|(\d{4})-W(\d{2})-(\d)"
# Time of day, extended (HH[:mm[:ss[.f]]]) or basic (HH[mm[ss[.f]]]).
_TIME = r"\d{2}(?::\d{2}(?::\d{2}(?:[.,]\d+)?)?)?|\d{2}(?:\d{2}(?:\d{2}(?:[.,]\d+)?)?)?"
# UTC offset: Z or +HH[[:]mm[[:]ss[.f]]].
_OFFSET = r"Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:\.\d+)?)?)?"
ISO_DATETIME = rf"^(?:{_DATE})(?:[T ]({_TIME})({_OFFSET})?)?\z"

_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _group(text: Column, index: int) -> Column:
    return F.regexp_extract(text, ISO_DATETIME, index)


def _int(text: Column) -> Column:
    return text.cast("int")


def _calendar_date(text: Column) -> tuple[Column, Column]:
    """(date, calendar_ok) from the date part of an ISO text matching ISO_DATETIME."""
    ext_y, basic_y, week_y = _group(text, 1), _group(text, 4), _group(text, 7)
    year = F.coalesce(F.nullif(ext_y, F.lit("")), F.nullif(basic_y, F.lit("")))
    month = F.when(ext_y != "", _group(text, 2)).otherwise(_group(text, 5))
    day = F.when(ext_y != "", _group(text, 3)).otherwise(_group(text, 6))
    ymd_text = F.concat_ws("-", year, month, day)
    ymd = F.try_to_date(ymd_text, "yyyy-MM-dd")
    # The formatter is lenient with some overflowing fields; a round trip is not.
    ymd_ok = ymd.isNotNull() & (F.date_format(ymd, "yyyy-MM-dd") == ymd_text)

    # ISO week date: Monday of week 1 is the Monday on or before 4 January.
    week, weekday = _int(_group(text, 8)), _int(_group(text, 9))
    jan4 = F.try_to_date(F.concat(week_y, F.lit("-01-04")), "yyyy-MM-dd")
    monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    week_date = F.date_add(monday, (week - 1) * 7 + (weekday - 1))
    week_ok = (
        jan4.isNotNull()
        & week.between(1, 53)
        & weekday.between(1, 7)
        & (F.weekofyear(week_date) == week)
    )

    is_week = week_y != ""
    year_text = F.when(is_week, week_y).otherwise(year)
    date = F.when(is_week, week_date).otherwise(ymd)
    ok = F.when(is_week, week_ok).otherwise(ymd_ok) & (year_text != "0000")
    return date, ok


def _time_digits(text: Column) -> Column:
    return F.regexp_replace(F.regexp_extract(_group(text, 10), r"^([\d:]*)", 1), ":", "")


def _time_ok(text: Column) -> Column:
    digits = _time_digits(text)
    hh, mm, ss = F.substring(digits, 1, 2), F.substring(digits, 3, 2), F.substring(digits, 5, 2)
    offset = F.regexp_replace(_group(text, 11), r"[^\d.]", "")
    off_h, off_m = F.substring(offset, 1, 2), F.substring(offset, 3, 2)
    return (
        (_int(F.coalesce(F.nullif(hh, F.lit("")), F.lit("0"))) < 24)
        & (_int(F.coalesce(F.nullif(mm, F.lit("")), F.lit("0"))) < 60)
        & (_int(F.coalesce(F.nullif(ss, F.lit("")), F.lit("0"))) < 60)
        & (_int(F.coalesce(F.nullif(off_h, F.lit("")), F.lit("0"))) < 24)
        & (_int(F.coalesce(F.nullif(off_m, F.lit("")), F.lit("0"))) < 60)
    )


def _valid(text: Column) -> tuple[Column, Column]:
    date, calendar_ok = _calendar_date(text)
    ok = F.coalesce(text.rlike(ISO_DATETIME) & calendar_ok & _time_ok(text), F.lit(False))
    return date, ok


def parse_iso_date(text: Column) -> Column:
    """Calendar date written in an ISO 8601 date or date-time text, else NULL.

    Accepts ``yyyy-MM-dd``, ``yyyyMMdd`` and ``yyyy-Www-d``, optionally followed
    by ``T`` or one space and a valid time with optional fraction and offset.
    The offset never shifts the date. Nothing is trimmed: a leading space or
    trailing text makes the whole value unusable.
    """
    date, ok = _valid(text)
    return F.when(ok, date)


def parse_iso_datetime(text: Column) -> Column:
    """Local date-time written in an ISO 8601 text as TIMESTAMP_NTZ, else NULL.

    A missing time means midnight. An offset is ignored: the wall-clock value
    is kept as written. Fractions beyond microseconds are cut.
    """
    date, ok = _valid(text)
    digits = _time_digits(text)
    frac = F.regexp_extract(_group(text, 10), r"[.,](\d+)$", 1)

    def part(start: int) -> Column:
        value = F.substring(digits, start, 2)
        return F.when(value == "", F.lit("00")).otherwise(value)

    stamp = F.concat(
        F.date_format(date, "yyyy-MM-dd"),
        F.lit(" "),
        part(1),
        F.lit(":"),
        part(3),
        F.lit(":"),
        part(5),
        F.lit("."),
        F.rpad(F.substring(frac, 1, 6), 6, "0"),
    )
    return F.when(ok, stamp.cast("timestamp_ntz"))


def utc_wall_clock(now: datetime | str) -> Column:
    """A UTC instant as a TIMESTAMP_NTZ literal holding UTC wall-clock time.

    Aware datetimes are converted to UTC; naive ones are taken as UTC. Using
    TIMESTAMP_NTZ keeps every later step independent of the session time zone.
    """
    if isinstance(now, str):
        now = datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def local_wall_clock(now_utc: Column, zone: str) -> Column:
    """Local wall-clock time in ``zone`` of a UTC TIMESTAMP_NTZ value."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), now_utc)


def local_yesterday(now_utc: Column, zone: str) -> Column:
    """The calendar day before the local date of ``now_utc`` in ``zone``."""
    return F.date_sub(F.to_date(local_wall_clock(now_utc, zone)), 1)


def format_stamp(now_utc: Column, zone: str) -> Column:
    """Local time as ``yyyy-MM-ddTHH:mm:ss.SSS``: milliseconds cut, no offset."""
    return F.date_format(local_wall_clock(now_utc, zone), _STAMP_FORMAT)


def utc_wall_clock_to_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ holding UTC wall-clock time as a TIMESTAMP (instant)."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts).cast("timestamp")


def instant_to_utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP (instant) as TIMESTAMP_NTZ UTC wall clock, whatever the session zone."""
    return F.to_timestamp_ntz(F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
