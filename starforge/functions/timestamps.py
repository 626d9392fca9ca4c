"""Trip time parsing and calendar parts.

Trip times arrive as text. A value is a time only when it has the exact form
``yyyy-MM-dd HH:mm:ss`` with an optional ``.`` and one to six fraction digits;
surrounding white space is ignored. It parses to that wall-clock time as
``timestamp_ntz`` so that no session time zone or daylight-saving rule can shift
it. Everything else (blank text, impossible dates such as February 30 or hour 24,
junk) becomes NULL; no row fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text form of a trip time, white space around it allowed.
TRIP_TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$"

# Calendar parts of a time, in output order: (suffix, Spark function).
CALENDAR_PARTS = (
    ("hour", F.hour),
    ("day", F.dayofmonth),
    ("month", F.month),
    ("year", F.year),
    ("weekday", F.dayofweek),  # 1 = Sunday ... 7 = Saturday
)


def parse_trip_time(text: Column | str) -> Column:
    """Text to ``timestamp_ntz``; NULL for anything that is not a valid trip time."""
    text = F.col(text) if isinstance(text, str) else text
    body = F.regexp_extract(text, TRIP_TIME_PATTERN, 1)
    return F.when(body != "", body.try_cast("timestamp_ntz")).otherwise(F.lit(None).cast("timestamp_ntz"))


def is_unparsed(text: Column | str) -> Column:
    """True when the text is present (not NULL) but is not a valid trip time."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & parse_trip_time(text).isNull()


def calendar_parts(ts: Column | str, prefix: str) -> list[Column]:
    """Hour, day, month, year and weekday of a wall-clock time, named ``<prefix>_<part>``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [fn(ts).alias(f"{prefix}_{suffix}") for suffix, fn in CALENDAR_PARTS]


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding a wall-clock time, as ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond fractions, as double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)
