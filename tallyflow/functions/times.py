"""Timestamp parsing, formatting and truncation, always in UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Date label patterns, keyed by format flag. Flag 2 is the event table's timestamp format.
DATE_LABEL_PATTERNS = {1: "yyyyMMddHHmmss", 2: "yyyy-MM-dd HH:mm:ss", 3: "yyyyMMdd"}
TIMESTAMP_FORMAT_FLAG = 2

_PROCESSING_TIME_KEY = "tallyflow.time_of_reading"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def time_of_reading() -> Column:
    """Return processing time (micro-batch start) as ``arrived_at`` for sources without timestamps."""
    return F.current_timestamp().alias(
        "arrived_at", metadata={_PROCESSING_TIME_KEY: True}
    )


def uses_processing_time(df: DataFrame) -> bool:
    """Return whether ``arrived_at`` comes from :func:`time_of_reading` rather than the source."""
    return _PROCESSING_TIME_KEY in df.schema["arrived_at"].metadata


def format_utc(instant: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. The datetime pattern must not contain commas or quotes."""
    # Unlike date_format, to_csv takes its time zone as an option rather than from the session.
    options = {"timestampFormat": pattern, "timeZone": "UTC"}
    return F.when(instant.isNotNull(), F.to_csv(F.struct(instant), options))


def format_date_label(instant: Column, format_flag: int) -> Column:
    """Format a timestamp according to ``format_flag``; return an empty string for unknown flags."""
    if format_flag not in DATE_LABEL_PATTERNS:
        return F.lit("")
    return format_utc(instant, DATE_LABEL_PATTERNS[format_flag])


def format_timestamp(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return format_date_label(instant, TIMESTAMP_FORMAT_FLAG)


def parse_stamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; return null if invalid."""
    well_formed = text.rlike(rf"\A{_DATE} {_TIME_OF_DAY}\z")
    return F.when(well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"))


def parse_iso_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` with up to nine fractional digits; return null if invalid."""
    well_formed = text.rlike(rf"\A{_DATE}T{_TIME_OF_DAY}(\.[0-9]{{1,9}})?Z\z")
    return F.when(well_formed, text.try_cast("timestamp_ltz"))


def tumbling_window_start(instant: Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing a timestamp."""
    epoch_seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    )


def tumbling_window_end(instant: Column, window_seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing a timestamp."""
    return shift_seconds(tumbling_window_start(instant, window_seconds), window_seconds)


def shift_seconds(instant: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of time zone or DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def add_calendar_days(instant: Column, days: int, time_zone: str = "UTC") -> Column:
    """Add calendar days in ``time_zone``, preserving the local time of day.

    Ambiguous local times resolve to the earlier instant; nonexistent ones shift forward by the gap.
    """
    local_time = F.from_utc_timestamp(instant, time_zone)
    return F.to_utc_timestamp(shift_seconds(local_time, days * DAY), time_zone)


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / DAY).cast("int"))


def year_text(instant: Column) -> Column:
    return F.year(utc_date(instant)).cast("string")


def month_text(instant: Column) -> Column:
    """Return the month as a string from ``1`` to ``12``, without zero padding."""
    return F.month(utc_date(instant)).cast("string")
