"""UTC date text: strict parsing, conversion to a civil time zone, formatting.

The feeds carry instants as ISO text such as ``2017-11-13T15:33:13.000Z``.
Parsing is strict: the text must have one to six fraction digits and a
literal ``Z`` and name a real calendar day; anything else parses to null, so a
bad value never fails a job and a filter on ``parse_utc(c).isNotNull()``
quarantines it. Conversion uses the IANA zone database, so daylight-saving
transitions are right for every year. All of it runs as native expressions
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone of the trial homes.
DEFAULT_ZONE = "Pacific/Auckland"

#: Shape of valid UTC text: date, ``T``, time, a dot, 1-6 fraction digits, ``Z``.
UTC_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z$"
#: Parse pattern; the six-digit fraction field also accepts fewer digits.
UTC_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
#: Local time text: six fraction digits and a trailing ``Z`` (kept for compatibility).
LOCAL_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
#: Report text for instants: three fraction digits and ``Z``.
MILLIS_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: Column | str) -> Column:
    """Instant of strict UTC text as a timestamp, or null when missing or malformed."""
    text = _col(c)
    return F.when(text.rlike(UTC_TEXT_REGEX), F.try_to_timestamp(text, F.lit(UTC_PARSE_FORMAT)))


def utc_to_local(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Civil (wall-clock) time in ``zone`` of a UTC instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def format_local(local: Column | str) -> Column:
    """Render civil time with six fraction digits and a trailing ``Z``."""
    return F.date_format(_col(local), LOCAL_TEXT_FORMAT)


def localize(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """UTC date text to local time text; null for missing or malformed text."""
    return format_local(utc_to_local(parse_utc(c), zone))


def format_millis(ts: Column | str) -> Column:
    """Render a UTC instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return F.date_format(_col(ts), MILLIS_TEXT_FORMAT)


def utc_month(ts: Column | str) -> Column:
    """UTC ``yyyy-MM`` of an instant."""
    return F.date_format(_col(ts), "yyyy-MM")
