"""Running (prefix) aggregates that stay balanced when one key is huge.

A running aggregate "per key in order" is normally a window partitioned by the
key, which puts every row of a hot key into one task.  Here the order column is
cut into blocks (``block_size`` consecutive order values); each (key, block) is
aggregated on its own, the per-block totals of earlier blocks are carried
forward on the small summary table, and every row combines its block-local
running value with that carry.  The big side is shuffled once, by
(key, block), so no task holds more than one block of one key; the summary has
one row per (key, block) and is broadcast by adaptive execution only when its
measured size allows.

Supported kinds are associative: ``count``, ``sum``, ``max``, ``min`` (``max``
and ``min`` also order structs, which gives arg-max style picks).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_scan_block"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind`` and its input expression."""

    name: str
    kind: str
    expr: Column | None = None


def _block_agg(spec: Running) -> Column:
    e = spec.expr if spec.expr is not None else F.lit(1)
    if spec.kind == "count":
        return F.count(e)
    if spec.kind == "sum":
        return F.sum(e)
    if spec.kind == "max":
        return F.max(e)
    if spec.kind == "min":
        return F.min(e)
    raise ValueError(f"unsupported running kind {spec.kind!r}")


def _carry_agg(spec: Running, col: Column) -> Column:
    # Totals of earlier blocks: counts add up, extremes take the extreme.
    return {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[spec.kind](col)


def _combine(spec: Running, carry: Column, local: Column) -> Column:
    if spec.kind in ("count", "sum"):
        if spec.kind == "count":
            return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if spec.kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
            block_size: int | None = 1 << 20, inclusive: bool = True) -> DataFrame:
    """Add each running aggregate of ``aggs`` per ``keys`` in ``order``.

    ``inclusive`` covers rows up to and including the current one; otherwise
    only rows strictly before it.  ``order`` must be unique within a key and
    its first column numeric (it defines the blocks).  Keys must be non-null.

    ``block_size=None`` is for input in which no key can have many rows: keys
    stay whole, so ``df`` is computed once and no summary is joined to it.
    """
    end = Window.currentRow if inclusive else -1
    if block_size is None:
        whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", *[_block_agg(a).over(whole).alias(a.name) for a in aggs])
    blocked = df.withColumn(_BLOCK, F.floor(F.col(order[0]) / F.lit(block_size)).cast("bigint"))
    summary = blocked.groupBy(*keys, _BLOCK).agg(
        *[_block_agg(a).alias(f"_b_{a.name}") for a in aggs])
    before = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, _BLOCK, *[
        _carry_agg(a, F.col(f"_b_{a.name}")).over(before).alias(f"_c_{a.name}") for a in aggs])
    local_w = Window.partitionBy(*keys, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = blocked.select("*", *[
        _block_agg(a).over(local_w).alias(f"_l_{a.name}") for a in aggs])
    joined = local.join(carry, on=[*keys, _BLOCK], how="left")
    out = joined.select(*df.columns, *[
        _combine(a, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}")).alias(a.name) for a in aggs])
    return out
