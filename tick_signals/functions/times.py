"""Event times and display times.

Every expression here is independent of the session time zone: instants are
handled as epoch numbers and wall clocks as zone-free timestamps.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

DISPLAY_OFFSET = "+07:00"
MICROS_PER_SECOND = 1_000_000


def event_time(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP, exact to the millisecond."""
    return F.timestamp_millis(ms)


def utc_wall_clock_ms(ms: Column) -> Column:
    """Epoch milliseconds as the zone-free UTC wall clock."""
    return F.timestamp_add("MILLISECOND", ms, epoch_ntz())


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP's UTC wall clock as a zone-free timestamp, to the microsecond."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def offset_seconds(offset: str) -> int | None:
    """Seconds east of UTC for a fixed offset such as ``+07:00``; None for a region name."""
    if offset.upper() in ("UTC", "Z", "GMT"):
        return 0
    m = re.fullmatch(r"(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?(?::?(\d{2}))?", offset.strip())
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60 + int(m.group(4) or 0))


def shift_wall_clock(utc_ntz: Column, zone: str) -> Column:
    """A UTC wall clock moved to ``zone``: a fixed offset, or a region with its rules."""
    seconds = offset_seconds(zone)
    if seconds is not None:
        return F.timestamp_add("SECOND", F.lit(seconds), utc_ntz) if seconds else utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def local_time(ts: Column, offset: str = DISPLAY_OFFSET) -> Column:
    """A stored instant as display time: its UTC wall clock moved by ``offset``."""
    return shift_wall_clock(utc_wall_clock(ts), offset)


def time_text(ms: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds as 'YYYY-MM-DD HH:MM:SS' in ``zone``, the fraction cut off."""
    return F.substring(shift_wall_clock(utc_wall_clock_ms(ms), zone).cast("string"), 1, 19)


def clock_text(local_ntz: Column) -> Column:
    """Time of day 'HH:MM:SS', plus '.ffffff' (six digits) only when the fraction is not zero."""
    t = F.substring(local_ntz.cast("string"), 12, 15)
    return F.when(F.length(t) > 8, F.rpad(t, 15, "0")).otherwise(t)
