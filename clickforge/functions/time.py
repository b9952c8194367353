"""Time expressions for click logs.

Click times are UTC instants. The logs' business zone is a fixed offset
(UTC+8 by default, no daylight saving), so local calendar parts are computed
with integer arithmetic on epoch seconds. None of these expressions depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_SECONDS = 8 * 3600
DAY_SECONDS = 86400

# Local hours of the three scoring blocks: block 1 is 12-14, block 2 is 17-19
# and block 3 is 21-23.
SCORING_BLOCKS = {1: (12, 13, 14), 2: (17, 18, 19), 3: (21, 22, 23)}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp (floored)."""
    return F.unix_seconds(_col(ts))


def local_seconds(ts, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    return epoch_seconds(ts) + F.lit(offset)


def local_date(ts, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar date of a UTC instant."""
    secs = local_seconds(ts, offset)
    days = F.floor(secs / F.lit(DAY_SECONDS)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local hour of day, 0-23."""
    return (F.pmod(local_seconds(ts, offset), F.lit(DAY_SECONDS)) / 3600).cast("int")


def local_day(ts, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local day of month, 1-31."""
    return F.dayofmonth(local_date(ts, offset))


def local_time(ts, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local wall-clock time as a zone-less timestamp."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset * 1_000_000)
    day_micros = F.lit(DAY_SECONDS * 1_000_000)
    days = F.floor(micros / day_micros).cast("int")
    rest = F.pmod(micros, day_micros)
    midnight = F.date_from_unix_date(days).cast("timestamp_ntz")
    seconds = (rest / F.lit(1_000_000)).cast("decimal(18,6)")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def scoring_block(ts, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Scoring block (1, 2 or 3) of a click by its local hour, else null."""
    hour = local_hour(ts, offset)
    expr = None
    for block, hours in SCORING_BLOCKS.items():
        cond = hour.isin(*hours)
        expr = F.when(cond, F.lit(block)) if expr is None else expr.when(cond, F.lit(block))
    return expr


def in_scoring_hours(ts, offset: int = LOCAL_OFFSET_SECONDS) -> Column:
    return scoring_block(ts, offset).isNotNull()


def seconds_to_timestamp(secs) -> Column:
    return F.timestamp_seconds(_col(secs))
