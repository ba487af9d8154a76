"""UTC date and time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Matches the ``tran_date`` format: yyyy-MM-dd HH:mm:ss.
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# The same format, with an optional ISO 8601 "T" separator and "Z" suffix.
_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?\z"

_COMPACT_DATE_PATTERN = r"\A(19\d\d|20\d\d)(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long period containing ``timestamp``.

    Periods are counted from the Unix epoch.
    """
    return floor_div(F.unix_seconds(timestamp), seconds)


def period_start(period: Column, seconds: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_index`."""
    return F.timestamp_seconds(period.cast("long") * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def epoch_date(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return utc_date(F.timestamp_seconds(seconds))


def epoch_text(seconds: Column | str) -> Column:
    """Format Unix epoch seconds as a UTC ``yyyy-MM-dd HH:mm:ss`` string."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch).cast("string")


def year_of_text(text: Column) -> Column:
    """Extract the year from a valid ``yyyy-MM-dd HH:mm:ss`` string; return null otherwise."""
    return F.when(
        text.rlike(_DATETIME_PATTERN), F.year(F.substring(text, 1, 10).try_cast("date"))
    )


def epoch_seconds_of_text(text: Column) -> Column:
    """Parse any timestamp format that tills send into 32-bit Unix epoch seconds.

    Datetimes and ``yyyyMMdd`` dates are interpreted as UTC. Any other integer is treated as seconds
    if it fits in 32 bits, and as milliseconds otherwise. All other input returns null.
    """
    epoch_millis = text.try_cast("long")
    date_ts = F.regexp_replace(
        text, _COMPACT_DATE_PATTERN, "$1-$2-$3T00:00:00Z"
    ).try_cast("timestamp")
    datetime_ts = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    seconds = (
        F.when(text.rlike(_COMPACT_DATE_PATTERN), F.unix_seconds(date_ts))
        .when(
            text.rlike(r"\A-?\d+\z"),
            F.coalesce(text.try_cast("int"), floor_div(epoch_millis, 1000)),
        )
        .when(text.rlike(_ISO_DATETIME_PATTERN), F.unix_seconds(datetime_ts))
    )
    return seconds.try_cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in whole years on ``as_of_date``, or null if it precedes ``birth_date``.

    A 29 February birthday is treated as 1 March in non-leap years.
    """

    def to_yyyymmdd(date: Column) -> Column:
        return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)

    return F.when(
        birth_date <= as_of_date,
        floor_div(to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date), 10_000).cast(
            "int"
        ),
    )
