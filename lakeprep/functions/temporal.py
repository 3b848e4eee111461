"""Wall-clock timestamp (TIMESTAMP_NTZ) and time zone helpers, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` are deliberately avoided: they convert
through the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    current_timestamp,
    expr,
    find_in_set,
    floor,
    lit,
    regexp_extract,
    replace,
    rpad,
    struct,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

from lakeprep.functions.expressions import to_column

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ISO_ZONE = "(?:Z|[+-][0-9]{2}:[0-9]{2})?"
_ISO_TIMESTAMP = rf"\A({_DATE}[T ]{_TIME}(?:\.[0-9]{{1,6}})?){_ISO_ZONE}\z"
_ISO_SECONDS = rf"\A({_DATE}[T ]{_TIME})(?:\.[0-9]+)?{_ISO_ZONE}\z"

# Post timestamps look like "Fri Mar 01 10:00:00 +0000 2024".
_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_POST_TIMESTAMP = rf"\A(?:{_WEEKDAYS}) (?:{_MONTHS}) [0-9]{{2}} {_TIME} [+-][0-9]{{4}} (?!0000)[0-9]{{4}}\z"

# Maps IANA names that the JVM does not list to equivalent JVM zone IDs.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ZERO = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def _seconds_since(origin: str, timestamp: Column | str) -> Column:
    return (to_column(timestamp) - expr(origin)).cast("long")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO 8601 as TIMESTAMP_NTZ; null if invalid. A zone suffix is dropped, not applied."""
    return regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def parse_post_timestamp(text: Column | str) -> Column:
    """Parse a post or ISO 8601 timestamp as TIMESTAMP_NTZ; null if invalid.

    Fractional seconds and the UTC offset are dropped.
    """
    text = to_column(text)
    month = find_in_set(text.substr(5, 3), lit(_MONTHS.replace("|", ","))).cast(
        "string"
    )
    year = text.substr(27, 4)
    day_and_time = text.substr(9, 11)
    iso = when(text.rlike(_POST_TIMESTAMP), concat_ws("-", year, month, day_and_time))
    return iso.otherwise(regexp_extract(text, _ISO_SECONDS, 1)).try_cast(
        "timestamp_ntz"
    )


def parse_zoned_timestamp(text: Column | str) -> Column:
    """Parse a post or ISO 8601 timestamp as ``struct<ts, offset_minutes>``, defaulting to UTC."""
    offset_text = regexp_extract(text, r"([+-][0-9]{2}:?[0-9]{2})(?: [0-9]{4})?\z", 1)
    hhmm = coalesce(replace(offset_text, lit(":")).try_cast("int"), lit(0))
    offset = (hhmm / 100).cast("int") * 60 + hhmm % 100
    seconds = _seconds_since(_UNIX_EPOCH, parse_post_timestamp(text))
    instant = timestamp_seconds(seconds - offset * 60)
    zoned = struct(instant.alias("ts"), offset.alias("offset_minutes"))
    return when(seconds.isNotNull(), zoned)


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_UNIX_EPOCH))


def get_iana_zones(spark: SparkSession) -> dict[str, str]:
    """Map each exact IANA time zone name to a zone ID accepted by ``to_local_time``."""
    jvm_zone_ids = (
        getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    names = [
        name
        for name in jvm_zone_ids[1:-1].split(", ")
        if not name.startswith("SystemV/")
    ]
    return {name: name for name in names} | _ZONE_ALIASES


def to_local_time(utc_time: Column | str, zone: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to local time in ``zone``. An unknown zone raises an error."""
    return convert_timezone(lit("UTC"), to_column(zone), utc_time)


def minute_index(timestamp: Column | str) -> Column:
    """Return the number of whole minutes from year 0 to a TIMESTAMP_NTZ."""
    return floor(_seconds_since(_YEAR_ZERO, timestamp) / 60)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count minute boundaries crossed between TIMESTAMP_NTZ values: 10:00:59 to 10:01:01 is 1."""
    return minute_index(end) - minute_index(start)


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    hours = floor(_seconds_since(_YEAR_ZERO, timestamp) / 3600)
    return timestamp_add("HOUR", hours, expr(_YEAR_ZERO))


def format_millis(timestamp: Column | str) -> Column:
    """Format a TIMESTAMP_NTZ as ``YYYY-MM-DD HH:MM:SS.fff``, truncated to milliseconds."""
    text = to_column(timestamp).cast("string")
    fraction = rpad(text.substr(21, 3), 3, "0")
    return concat(text.substr(1, 19), lit("."), fraction)


def now(fixed_time: datetime | None = None) -> Column:
    """Return the current timestamp, or ``fixed_time`` if given, for reproducible reruns."""
    return current_timestamp() if fixed_time is None else lit(fixed_time)
