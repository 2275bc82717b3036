"""Time expressions that do not depend on the session time zone.

Hours, intervals and dates are computed from epoch seconds, and text times
carry an explicit UTC offset, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted measurement-time text: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ'.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """UTC timestamp of a measurement-time text; NULL for any other form."""
    t = _col(text)
    utc_text = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), F.lit(" +0000"))
    return F.when(
        t.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(utc_text, F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def floor_seconds(ts, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    secs = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(secs / step).cast("long") * step)


def interval_number(ts, seconds: int) -> Column:
    """Index of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / (seconds * 1_000_000)).cast("long")


def utc_hour(ts) -> Column:
    """``ts`` truncated to its UTC hour."""
    return floor_seconds(ts, 3600)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def folder_time(year="year", month="month", day="day", hour="hour") -> Column:
    """UTC timestamp of an hour folder's (year, month, day, hour) values; NULL if invalid."""
    return F.try_make_timestamp(
        _col(year).cast("int"), _col(month).cast("int"), _col(day).cast("int"),
        _col(hour).cast("int"), F.lit(0), F.lit(0), F.lit("UTC"),
    )


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, fractions kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def time_folder_values(ts) -> dict:
    """Zero-padded UTC year/month/day/hour texts of a timestamp, as the lake folders use."""
    secs = F.unix_seconds(_col(ts))
    ntz = F.to_utc_timestamp(F.timestamp_seconds(secs), F.current_timezone())
    return {
        "year": F.lpad(F.year(ntz).cast("string"), 4, "0"),
        "month": F.lpad(F.month(ntz).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(ntz).cast("string"), 2, "0"),
        "hour": F.lpad(F.hour(ntz).cast("string"), 2, "0"),
    }
