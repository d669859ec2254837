"""Row-level transformations: projection, filtering, rule-based emission,
tokenising, routing, partition placement, skew reports and stream merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import java_split_spaces, strip_affix
from eddy.operators.scan import Running, running


def project_events(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Narrow events to the given columns or expressions (pruned at the scan)."""
    return df.select(*cols)


def filter_events(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` is true; a null result drops the row."""
    return df.where(predicate)


def conditional_emit(df: DataFrame, rules: list[tuple[Column, Column]], keep: list[str],
                     out: str = "out") -> DataFrame:
    """Zero or one text per row: the first matching rule's expression; rows matching no rule emit nothing."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return df.select(*keep, expr.alias(out)).where(F.col(out).isNotNull())


def clean_key(df: DataFrame, col: str, affix: str | None, out: str) -> DataFrame:
    """Canonicalise a key column by removing ``affix`` once from each end."""
    return df.withColumn(out, strip_affix(col, affix))


def tokenize(df: DataFrame, line: str, keep: list[str], word: str = "word", pos: str = "pos") -> DataFrame:
    """One row per token of ``line`` (Java single-space split rules), numbered from 0."""
    return df.select(*keep, F.posexplode(java_split_spaces(line)).alias(pos, word))


def word_count(tokens: DataFrame, word: str = "word", name: str = "n") -> DataFrame:
    """Occurrences per distinct word, compared exactly."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias(name))


def word_count_trace(tokens: DataFrame, order: list[str], word: str = "word", name: str = "n",
                     block_size: int = 1 << 16) -> DataFrame:
    """After each token in ``order``, that word's count so far (skew-safe prefix scan)."""
    return running(tokens, [word], order, [Running(name, "count")], block_size)


def route(df: DataFrame, rules: list[tuple[str, Column]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with exactly one route: the first rule that holds, else ``default``."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default))


def place_by_key(df: DataFrame, key: str, n: int, name: str = "partition_id") -> DataFrame:
    """Put each row into output partition ``key mod n`` (placement by id, not by hash)."""
    placed = df.withColumn(name, F.pmod(F.col(key), F.lit(n)).cast("int"))
    return placed.repartitionById(n, F.col(name))


def key_distribution(df: DataFrame, key: str, n: int) -> DataFrame:
    """Skew report of hash-partitioning rows by ``key`` into ``n`` partitions.

    Uses the same hash as Spark's shuffle (Murmur3 of the key, mod ``n``), so
    the report shows exactly where ``repartition(n, key)`` would put each key,
    but it only moves per-key partial counts, never the rows themselves.
    A null key is one key.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    placed = per_key.withColumn("partition_id", F.pmod(F.hash(F.col(key)), F.lit(n)).cast("int"))
    return placed.groupBy("partition_id").agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("users"))


def merge_streams(left: DataFrame, right: DataFrame, left_cols: list[Column], right_cols: list[Column],
                  names: list[str]) -> DataFrame:
    """Project two inputs to one shape and interleave them, keeping duplicates."""
    a = left.select(*[c.alias(n) for c, n in zip(left_cols, names)])
    b = right.select(*[c.alias(n) for c, n in zip(right_cols, names)])
    return a.unionByName(b)
