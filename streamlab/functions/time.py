"""Event-time helpers: epoch milliseconds as timestamps and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Epoch milliseconds of 0001-01-01 UTC, and the last ones whose microseconds fit a timestamp, less a day for windows.
MIN_TS_MS = -62_135_596_800_000
MAX_TS_MS = (2**63 - 1) // 1000 - 86_400_000
# The last millisecond of the year 9999.
MAX_DAY_MS = 253_402_300_799_999
LEAST_MS = -(2**63)


def millis_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds (``bigint``) as a ``timestamp``; null before year 1 and after year 294,000.

    A time outside that range has no timestamp; it becomes null instead of
    failing the whole job, and such a row lands in no time window.
    """
    c = _col(ms)
    return F.when((c >= F.lit(MIN_TS_MS)) & (c <= F.lit(MAX_TS_MS)), F.timestamp_millis(c))


def utc_day(ms: Column | str) -> Column:
    """The UTC calendar day of epoch milliseconds, whatever the session time zone; null where there is none."""
    possible = _col(ms).between(F.lit(MIN_TS_MS), F.lit(MAX_TS_MS))
    return F.when(possible, F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int")))


def behind(ms: Column | str, delay_ms: int) -> Column:
    """``delay_ms`` before ``ms`` (null stays null); the smallest 64-bit number where there is nothing so early."""
    return F.when(_col(ms) < F.lit(LEAST_MS + delay_ms), F.lit(LEAST_MS)).otherwise(_col(ms) - F.lit(delay_ms))
