"""Time text handling for FHIR ``dateTime`` values.

FHIR stores times as ISO 8601 text with a per-value offset. Reports read them in two ways:

* as an *instant*: the offset is applied (a missing offset means UTC, a date alone means its
  midnight), giving a ``TimestampType`` value;
* as a *wall clock*: the date and time as written, offset ignored, giving ``TimestampNTZType``.

Text that is not ISO 8601 counts as missing. Every helper is a built-in Catalyst expression and
gives the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally followed by 'T', a time with optional seconds and fraction, and an offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$"
# The trailing offset of a time, if any.
OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# English weekday names, indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _iso(text: Column) -> Column:
    """The text when it is ISO 8601, else NULL."""
    return F.when(text.rlike(ISO_DATE_TIME), text)


def _as_utc_text(text: Column) -> Column:
    """ISO text completed to a full time with an explicit zone: 'Z' where none is written."""
    has_time = text.contains("T")
    return (
        F.when(~has_time, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.endswith("Z") | text.rlike(OFFSET_SUFFIX), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )


def instant(text: Column) -> Column:
    """The instant a time text denotes, as a ``timestamp``; NULL when unparseable.

    The offset is applied; text without one is read as UTC, whatever the session zone. The pattern is matched once
    for each text: filters evaluate an expression wherever it stands.
    """
    return F.when(text.rlike(ISO_DATE_TIME), _as_utc_text(text).try_cast("timestamp"))


def wall_clock(text: Column) -> Column:
    """The date and time as written, offset dropped, as ``timestamp_ntz``; NULL when unparseable."""
    return F.regexp_replace(_iso(text), OFFSET_SUFFIX, "").try_cast("timestamp_ntz")


def wall_micros(text: Column) -> Column:
    """Microseconds from 1970-01-01T00:00 to the wall clock of a time text, offset ignored."""
    # Reading the wall clock as if it were UTC places it on a zone-free time line.
    bare = F.regexp_replace(_iso(text), OFFSET_SUFFIX, "")
    as_utc = F.when(bare.contains("T"), F.concat(bare, F.lit("Z"))).otherwise(F.concat(bare, F.lit("T00:00:00Z")))
    return F.unix_micros(as_utc.try_cast("timestamp"))


def whole_hours_elapsed(start: Column, end: Column) -> Column:
    """Whole hours elapsed between two instants, truncated toward zero; negative stays are kept."""
    # A double-to-long cast truncates toward zero; micro differences are exact in a double.
    return ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_boundaries_crossed(start_text: Column, end_text: Column) -> Column:
    """Hour boundaries between two wall clocks: the difference of both truncated to the hour.

    10:50 to 11:05 gives 1. Offsets are ignored, so hours are counted as the clocks show them.
    """
    start_hour = F.floor(wall_micros(start_text) / F.lit(MICROS_PER_HOUR))
    end_hour = F.floor(wall_micros(end_text) / F.lit(MICROS_PER_HOUR))
    return (end_hour - start_hour).cast("long")


def month_start(wall: Column) -> Column:
    """First day of the month of a wall-clock timestamp, as a ``date``."""
    return F.trunc(wall.cast("date"), "month")


def weekday_name(day_number: Column) -> Column:
    """English weekday name of Spark's ``dayofweek`` number (1 = Sunday)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_number.cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
