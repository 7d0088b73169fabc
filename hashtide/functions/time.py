"""Time helpers: event time and epoch-aligned buckets.

Buckets are computed on epoch microseconds with integer arithmetic, so they do not depend
on the session time zone and are exact at microsecond precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(created: Column | str = "created_at", received: Column | str = "received_at") -> Column:
    """Event time of a post: when the source says it was created, else when it arrived."""
    return F.coalesce(_col(created), _col(received))


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket ``[start, start + seconds)`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    size = F.lit(seconds * MICROS_PER_SECOND).cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, size))


def bucket_end(ts: Column | str, seconds: int) -> Column:
    """End (exclusive) of the epoch-aligned bucket holding ``ts``."""
    us = F.unix_micros(_col(ts))
    size = F.lit(seconds * MICROS_PER_SECOND).cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, size) + size)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as DOUBLE, at microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


# Posts arriving more than this long after (or before) their event time are not counted
# by the continuous event-time report.
LATENESS_SECONDS = 600


def within_lateness(received: Column | str, ts: Column | str, seconds: int = LATENESS_SECONDS) -> Column:
    """True when arrival and event time are at most ``seconds`` apart, either way."""
    delay = F.unix_micros(_col(received)) - F.unix_micros(_col(ts))
    bound = F.lit(seconds * MICROS_PER_SECOND).cast("bigint")
    return (delay <= bound) & (delay >= -bound)
