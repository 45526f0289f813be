"""Time helpers: durations, epoch-aligned tumbling windows and UTC formatting.

Window arithmetic works on microseconds since the epoch with integer
operations, so results do not depend on the session time zone and a window
boundary is exact to the microsecond.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

DAY_US = _UNITS_US["day"]
SECOND_US = _UNITS_US["second"]


def duration_us(text: str | int) -> int:
    """Parse '5 seconds', '1 day', '-8 hours' (or pass microseconds through)."""
    if isinstance(text, int):
        return text
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not match or match.group(2) not in _UNITS_US:
        raise ValueError(f"cannot read duration {text!r}")
    return int(match.group(1)) * _UNITS_US[match.group(2)]


def interval_literal(us: int) -> str:
    """Render microseconds as a Spark duration string for window()/withWatermark()."""
    if us % SECOND_US == 0:
        return f"{us // SECOND_US} seconds"
    return f"{us} microseconds"


def window_start(ts: Column, width_us: int, offset_us: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window [start, start + width) holding ts.

    ``offset_us`` shifts the grid: windows of one day with an offset of 16 hours
    run from 16:00 UTC to 16:00 UTC, i.e. calendar days in UTC+8.
    """
    us = F.unix_micros(ts)
    start = us - F.pmod(us - F.lit(offset_us), F.lit(width_us))
    return F.timestamp_micros(start)


def shift(ts: Column, us: int | Column) -> Column:
    """ts plus a number of microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(us))


def tick_end(ts: Column, tick_us: int) -> Column:
    """End of the refresh tick holding ts; ticks end at multiples of tick_us."""
    return shift(window_start(ts, tick_us), tick_us)


def format_utc(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    seconds = F.unix_micros(ts).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.date_format(wall, pattern)
