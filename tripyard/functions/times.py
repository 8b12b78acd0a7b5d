"""Time expressions: the clock argument, ISO-8601 text in both directions, and UTC days.

All expressions assume a UTC session time zone; the jobs pin it with ``use_utc``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The fixed clock every job uses unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: naive times are read as UTC wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def to_utc_datetime(value: dt.datetime | str | None) -> dt.datetime:
    """Normalise an ``as_of`` argument to an aware UTC datetime (naive means UTC)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_of_column(as_of: dt.datetime | str | Column | None = None) -> Column:
    """The clock as a timestamp literal, independent of the session time zone.

    A column is taken as it is: ``current_timestamp()`` moves with every micro-batch.
    """
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    when = to_utc_datetime(as_of)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (when - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def to_date_value(value: dt.date | str) -> dt.date:
    """Normalise a date argument given as a date or as YYYY-MM-DD text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def iso_text(ts: Column) -> Column:
    """ISO text with a 'T' separator and no zone; six fraction digits only when non-zero."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def plain_text(ts: Column) -> Column:
    """Date, space and time, with six fraction digits only when non-zero."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


# Accepted ISO-8601 shapes: a date, optionally 'T' or a space and HH, HH:MM or HH:MM:SS with an
# optional fraction, then optionally Z or a +HH:MM / -HH:MM offset of less than a day.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d+)?)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)
# The same shapes as a datetime pattern, once the separator is 'T', the offset is cut off and the
# fraction is at most six digits after a dot.
_ISO_PARSE_FORMAT = "yyyy-MM-dd['T'HH[:mm[:ss[.SSSSSS]]]]"
_OFFSET = r"([+-])(\d{2}):(\d{2})\z"
# The usual shape, which a cast reads as it is and much faster than a datetime pattern does.
_PLAIN_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"


def parse_iso_time(text: Column) -> Column:
    """Parse ISO-8601 text into a UTC instant; NULL when the text is not such a time.

    The offset is subtracted, no offset means UTC, and fraction digits past six are dropped.
    """
    normal = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    normal = F.regexp_replace(normal, r"[.,](\d{1,6})\d*", ".$1")
    local = F.try_to_timestamp(F.regexp_replace(normal, r"(Z|[+-]\d{2}:\d{2})\z", ""), F.lit(_ISO_PARSE_FORMAT))
    part = lambda n: F.regexp_extract(text, _OFFSET, n)
    minutes = part(2).cast("int") * 60 + part(3).cast("int")
    ahead = F.make_dt_interval(mins=F.when(part(1) == "-", -minutes).otherwise(minutes))
    return F.when(text.rlike(_PLAIN_TIME), text.try_cast("timestamp")).when(
        text.rlike(ISO_TIME_PATTERN), F.when(text.rlike(_OFFSET), local - ahead).otherwise(local)
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(ts)
