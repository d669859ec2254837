"""String expressions: affix trimming, Java-style splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_affix(value: str | Column, affix: str | None) -> Column:
    """Remove one whole copy of ``affix`` from the start and one from the end.

    Null stays null; a null or empty affix changes nothing; when the two copies
    would overlap (``"aaa"`` with ``"aa"``) the result is the empty string.
    SQL ``trim`` is not used: it strips a character set repeatedly.
    """
    v = _col(value)
    if not affix:
        return v
    n = len(affix)
    a = F.lit(affix)
    head = v.startswith(a)
    tail = v.endswith(a)
    length = F.length(v)
    start = F.when(head, F.lit(n + 1)).otherwise(F.lit(1))
    cut = F.when(head, F.lit(n)).otherwise(F.lit(0)) + F.when(tail, F.lit(n)).otherwise(F.lit(0))
    keep = length - cut
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        keep <= 0, F.lit("")).otherwise(F.substring(v, start, keep))


def java_split_spaces(line: str | Column) -> Column:
    """Tokens of ``line`` split at every single space, with Java ``split(" ")`` rules.

    An empty line gives one empty token, a line of only spaces gives none, and
    otherwise trailing spaces are dropped before splitting, so leading and
    repeated spaces give empty tokens.  Tabs and other white space are kept
    inside tokens.
    """
    v = _col(line)
    stripped = F.rtrim(v)
    return (F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
