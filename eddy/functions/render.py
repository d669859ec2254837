"""Text renderings of events and results for file and bus export.

The formats are the project's wire formats; ``format_string`` prints a null
argument as ``null`` exactly as Java's ``String.format`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire formats of a click event and of a per-URL window count.
EVENT_LINE = "WebPageAccessEvent{userName='%s', url='%s', accessTime=%s}"
WINDOW_COUNT_LINE = "UrlClickCountWindow{start=%d, end=%d, url='%s', count=%d}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_event(user: str | Column = "user_name", url: str | Column = "url",
                 access_time: str | Column = "access_time") -> Column:
    return F.format_string(EVENT_LINE, _col(user), _col(url), _col(access_time))


def render_window_count(start_ms: str | Column, end_ms: str | Column, url: str | Column,
                        count: str | Column) -> Column:
    return F.format_string(WINDOW_COUNT_LINE, _col(start_ms), _col(end_ms), _col(url), _col(count))


def render_user_url(user: str | Column = "user_name", url: str | Column = "url") -> Column:
    """``user: url`` with nulls printed as ``null``."""
    return F.format_string("%s: %s", _col(user), _col(url))
