"""Calendar parts of epoch-millisecond event times, always in UTC.

Dates come from integer arithmetic (``date_from_unix_date`` of whole days),
so results never depend on the session or worker time zone.  All of these are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ms) / MS_PER_DAY).cast("int"))


def utc_hour(ms) -> Column:
    return F.pmod(F.floor(_c(ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def utc_minute(ms) -> Column:
    return F.pmod(F.floor(_c(ms) / 60_000), F.lit(60)).cast("int")


def utc_second(ms) -> Column:
    return F.pmod(F.floor(_c(ms) / MS_PER_SECOND), F.lit(60)).cast("int")


def epoch_ms_to_timestamp(ms) -> Column:
    """Instant with millisecond precision."""
    return F.timestamp_millis(_c(ms))


def epoch_ms_to_whole_second(ms) -> Column:
    """Instant truncated (integer division, never rounding) to whole seconds."""
    return F.timestamp_seconds(F.floor(_c(ms) / MS_PER_SECOND))


def year_of(ms) -> Column:
    return F.year(utc_date(ms))


def month_of(ms) -> Column:
    return F.month(utc_date(ms))


def day_of_month(ms) -> Column:
    return F.dayofmonth(utc_date(ms))


def iso_week(ms) -> Column:
    """ISO-8601 week number (2018-12-31 is week 1)."""
    return F.weekofyear(utc_date(ms))


def iso_week_year(ms) -> Column:
    """ISO week-based year: the calendar year of the week's Thursday."""
    d = utc_date(ms)
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def weekday_sunday_one(ms) -> Column:
    """Day of week, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(utc_date(ms))


def weekday_sunday_zero_text(ms) -> Column:
    """Day of week as text, '0' for Sunday to '6' for Saturday."""
    return (F.dayofweek(utc_date(ms)) - 1).cast("string")


def weekday_name(ms) -> Column:
    """English day name, 'Monday' to 'Sunday'."""
    return F.date_format(utc_date(ms), "EEEE")


def month_text(ms) -> Column:
    """'yyyy-MM' of the UTC instant."""
    return F.date_format(utc_date(ms), "yyyy-MM")


def date_text(ms) -> Column:
    """'yyyy-MM-dd' of the UTC instant."""
    return F.date_format(utc_date(ms), "yyyy-MM-dd")


def iso_instant_text(ms) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', plus '.' and six fraction digits (milliseconds
    then '000') when the instant is not a whole second."""
    ms = _c(ms)
    base = F.concat(
        date_text(ms), F.lit("T"),
        F.lpad(utc_hour(ms).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(utc_minute(ms).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(utc_second(ms).cast("string"), 2, "0"),
    )
    frac = F.pmod(ms, F.lit(MS_PER_SECOND))
    return F.when(frac == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 3, "0"), F.lit("000")))


def date_in_path(path) -> Column:
    """The first YYYY-MM-DD found in a file path, as a date."""
    return F.to_date(F.regexp_extract(_c(path), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
