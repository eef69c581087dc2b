"""UTC calendar parts of timestamps, independent of the session time zone.

Days, hours and minutes of the click feed and the action log are defined in
UTC.  Spark's ``to_date``, ``date_trunc`` and ``date_format`` follow the
session time zone, so these helpers work on epoch milliseconds instead and
give the same answer on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000
_MINUTE_MS = 60_000


def _ms(ts: Column | str) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_ms(ts) / _DAY_MS).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_millis(F.floor(_ms(ts) / _HOUR_MS) * _HOUR_MS)


def utc_minute_start(ts: Column | str) -> Column:
    """The timestamp truncated to its minute."""
    return F.timestamp_millis(F.floor(_ms(ts) / _MINUTE_MS) * _MINUTE_MS)


def utc_hhmm(ts: Column | str) -> Column:
    """``HH:mm`` of a timestamp in UTC."""
    minutes = F.floor(_ms(ts) / _MINUTE_MS)
    return F.format_string("%02d:%02d", F.pmod(F.floor(minutes / 60), F.lit(24)), F.pmod(minutes, F.lit(60)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """The UTC hour (0-23) of a timestamp."""
    return F.pmod(F.floor(_ms(ts) / _HOUR_MS), F.lit(24))


def parse_utc(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as a UTC instant; null when it does not parse."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(F.concat(col, F.lit("+00:00")), F.lit(pattern + "XXX"))
