"""Mixing of sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_cdf(mean: float) -> list[float]:
    """P(count <= 0), P(count <= 1), ... of a Poisson distribution, as far as doubles tell them from 1."""
    total, steps, k = 0.0, [], 0
    while True:
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else 1.0
        if total >= 1 - 2**-50 or (k > mean and steps and total == steps[-1]):
            return steps
        steps.append(total)
        k += 1


def repetition_rates(docs: DataFrame, weights: dict[str, float], source_col: str, text_col: str,
                     epochs: float) -> tuple[dict[str, float], float]:
    """Mean copies of a document of each named source, and of all other documents.

    The output holds ``epochs`` times the characters of the input.  A named source makes up
    its weight of them; what the weights leave of 1 goes to the other documents, in
    proportion to their sizes.  The weights of sources without text go to the rest.
    """
    named = F.when(F.col(source_col).isin(list(weights)), F.col(source_col))
    sizes = {r["name"]: r["size"] or 0 for r in
             docs.groupBy(named.alias("name")).agg(F.sum(F.length(text_col)).alias("size")).collect()}
    shares = dict(weights) | {None: max(0.0, 1 - sum(weights.values()))}
    present = sum(w for name, w in shares.items() if sizes.get(name))
    total = sum(sizes.values()) * epochs
    rates = {name: w / present * total / sizes[name] if sizes.get(name) and present else epochs
             for name, w in shares.items()}
    return rates, rates.pop(None)


def uniform(*keys: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends on the keys and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(2.0**53)


def mix_sources(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0, seed: int = 17,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares, in random order.

    Each document's number of copies is drawn from a Poisson distribution whose mean is its
    source's repetition rate (see ``repetition_rates``).  The draw is the inverse of the
    distribution at a hash of id, text and seed, so reruns give the same copies.  All columns
    stay, and ``copy`` (from 1) is added or replaced.  A null or unnamed source belongs to
    the rest.  Null and empty texts are drawn like others.  Rows that are equal in id and
    text get the same number of copies each.
    """
    if any(w < 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must be non-negative and add up to 1 at most")
    rates, rest = repetition_rates(docs, weights, source_col, text_col, epochs)
    draw = uniform(id_col, text_col, seed=seed)

    def copies(rate: float) -> Column:
        steps = F.array(*(F.lit(x) for x in poisson_cdf(rate))).cast("array<double>")
        return F.size(F.filter(steps, lambda p: p <= draw))

    count = copies(rest)
    for name, rate in rates.items():
        count = F.when(F.col(source_col) == name, copies(rate)).otherwise(count)
    own = [c for c in docs.columns if c != "copy"]
    numbered = (docs.select(*own, count.alias("copy")).where("copy > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), "copy"))))
    place = F.xxhash64(F.lit(seed + 1), id_col, text_col, "copy")
    return numbered.repartition(place).sortWithinPartitions(place)
