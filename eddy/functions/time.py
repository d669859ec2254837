"""Event-time expressions.

Click logs carry their event time as text.  A value is accepted only when it
is exactly ``yyyy-MM-dd HH:mm:ss`` (24-hour clock) and names a real instant;
it is read as UTC whatever the session zone is.  Everything else (ISO forms,
epoch digits, fractions, blanks, impossible dates) yields null so callers can
set the row aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Shape check that goes with EVENT_TIME_FORMAT: four-digit year, two-digit fields, one space.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Timestamp of ``text`` read strictly with ``fmt`` as UTC; null when unreadable."""
    c = _col(text)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z"))
    if fmt == EVENT_TIME_FORMAT:
        return F.when(c.rlike(_EVENT_TIME_SHAPE), parsed)
    return parsed


def epoch_millis(ts: str | Column) -> Column:
    return F.unix_millis(_col(ts))


def from_millis(ms: str | Column) -> Column:
    return F.timestamp_millis(_col(ms))


def normalize_epoch_millis(value: str | Column) -> Column:
    """Mixed epoch seconds / milliseconds to milliseconds.

    A value whose decimal text (sign included) is exactly 10 characters long
    is taken as seconds, anything else as milliseconds.
    """
    v = _col(value)
    return F.when(F.length(v.cast("string")) == 10, v * F.lit(1000)).otherwise(v)


def utc_text(ms: str | Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Render epoch milliseconds as UTC text (milliseconds dropped)."""
    return F.date_format(F.timestamp_millis(_col(ms)), fmt)
