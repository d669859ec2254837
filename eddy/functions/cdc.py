"""Change-record expressions: topic parts, operation words and JSON row images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Change-capture operation codes and the words the uniform change table uses.
OP_WORDS = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_part(topic: str | Column, index: int) -> Column:
    """The ``index``-th (0-based) dot-separated part of a topic such as ``cdc.campus.student_info``."""
    return F.split(_col(topic), r"\.").getItem(index)


def op_word(op: str | Column) -> Column:
    expr = None
    for code, word in OP_WORDS.items():
        expr = F.when(_col(op) == code, word) if expr is None else expr.when(_col(op) == code, word)
    return expr


def clean_image(image: str | Column) -> Column:
    """A JSON row image without null-valued fields; a missing image becomes ``{}``.

    Values pass through the variant type, so numbers stay numbers and strings
    keep their exact text.
    """
    m = F.from_json(_col(image), "map<string,variant>")
    kept = F.map_filter(m, lambda k, v: v.isNotNull() & ~F.is_variant_null(v))
    return F.coalesce(F.to_json(kept), F.lit("{}"))


def image_field(image: str | Column, field: str, type_: str = "bigint") -> Column:
    """One typed field of a JSON image; null when missing, null or of another type."""
    return F.from_json(_col(image), f"struct<{field}:{type_}>").getField(field)


def row_image(after: str | Column, before: str | Column, op: str | Column) -> Column:
    """The image that names a row: ``after``, or ``before`` for a delete."""
    return F.when(_col(op) == "d", _col(before)).otherwise(_col(after))
