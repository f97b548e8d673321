"""Zone-free clock conversions.

Fill times are ``timestamp_ntz`` read as UTC, the tape clock is epoch
milliseconds and delivery times are instants. Every conversion here is plain
integer arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_epoch_us(c) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC."""
    c = _col(c)
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)


def ntz_epoch_ms(c) -> Column:
    """Milliseconds since the epoch of a ``timestamp_ntz`` read as UTC (floor)."""
    return F.floor(ntz_epoch_us(c) / F.lit(1000)).cast("bigint")


def instant_epoch_us(c) -> Column:
    """Microseconds since the epoch of a zoned ``timestamp`` (an instant)."""
    return F.unix_micros(_col(c))


def ms_day(ms) -> Column:
    """UTC date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))
