"""What quality filters remove together: every step of every order in which they can run.

A row fails some of the filters.  That mask says for each step of each order whether the
row is kept, removed or gone already.  All of these outcomes of one mask are the fields of a
single wide integer, so adding up the integers of a part's rows counts every outcome at once.
A field has 64 bits and a row adds at most the number of orders to it, so none can overflow
into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import stored
from eddy.session import ship_package

COUNTS = ("kept", "removed", "redundant", "unique_fails", "shapley")
#: Sums of more parts than this are handed on before a task reads further.
HELD_PARTS = 1000
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_failures(text: Column | str) -> dict[str, Column]:
    """Which filters a text fails; a null counts as an empty text.

    A: under 100 words.  B: under 80 % of its words are distinct.  C: over 10 % of its
    characters are ASCII capitals.  D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    body = F.btrim(text, F.lit(WHITE_SPACE))
    found = F.split(body, f"[{WHITE_SPACE}]+")
    words, distinct = (F.when(body == "", 0).otherwise(F.size(w)) for w in (found, F.array_distinct(found)))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": words < 100, "B": distinct.cast("long") * 100 < words.cast("long") * 80,
            "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 10, "D": text.rlike("[#$%&*|]")}


def with_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language, or an empty string) and the filters A to E that each row fails.

    E: the same text has a smaller ``doc_id`` somewhere.  Rows that repeat an id and its text
    don't make each other fail, nor does a row without id.
    """
    facts = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                               F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                               *(failed.alias(name) for name, failed in text_failures("text").items())), "filter-failures")
    # Joined by text and id: copies of one text, however many, spread over all tasks.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return facts.join(first, ["digest", "doc_id"], "left").withColumn("E", repeated).drop("digest", "first")


@cache
def _outcomes(filters: int, losses: int) -> tuple[int, ...]:
    """For every mask (failed filters, then the kinds of loss that a row would be): its integer."""
    orders = np.array(list(permutations(range(filters))))
    numbers = []
    for mask in range(1 << (filters + losses)):
        failed = np.array([mask >> i & 1 for i in range(filters)], dtype=bool)
        fails = failed[orders]
        gone = np.cumsum(fails, axis=1) - fails > 0
        removed = fails & ~gone
        by_filter = np.array([removed[orders == f].sum() for f in range(filters)])
        fields = [~fails & ~gone, removed, fails & gone, fails & (failed.sum() == 1), by_filter[orders]]
        fields += [removed & bool(mask >> (filters + i) & 1) for i in range(losses)]
        numbers.append(int.from_bytes(np.stack(fields, axis=-1).astype("<u8").tobytes(), "little"))
    return tuple(numbers)


def _added(size: int, numbers: Callable[[pa.RecordBatch], Iterator[tuple[str, int]]]):
    """Add up the (part, integer) pairs of a task's rows; a number takes ``size`` bytes."""
    def rows(sums: dict[str, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array([n.to_bytes(size, "little") for n in sums.values()], pa.binary())],
                                          ["part", "counters"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, int] = {}
        for batch in batches:
            for part, number in numbers(batch):
                sums[part] = sums.get(part, 0) + number
                if len(sums) > HELD_PARTS:
                    yield rows(sums)
                    sums = {}
        yield rows(sums)

    return run


def interactions(rows: DataFrame, filters: list[str], losses: list[str], part: str = "part") -> DataFrame:
    """Counts per part, order of the filters and step.

    ``filters`` names up to five boolean columns, true where a row fails; their names, joined,
    make up ``filter_order``.  ``losses`` names up to three boolean columns; a row removed while
    such a column is true is counted under its name.  Nulls count as false.  Repeated rows all
    count.  A table without rows gives none.

    Per step: ``kept`` (after it), ``removed`` (by it), ``redundant`` (failing its filter, but
    removed earlier), ``unique_fails`` (failing its filter only) and ``shapley`` (removed by its
    filter, summed over all orders).
    """
    if not 1 <= len(filters) <= 5 or len(losses) > 3:
        raise ValueError("one to five filters and up to three kinds of loss can be audited")
    ship_package(rows.sparkSession)
    n, kinds = len(filters), len(losses)
    names = [*COUNTS, *losses]
    orders = list(permutations(filters))
    shape = (len(orders), n, len(names))
    size = 8 * int(np.prod(shape))

    def of_masks(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
        table = _outcomes(n, kinds)
        same = pa.Table.from_batches([batch]).group_by(["part", "mask"]).aggregate([([], "count_all")])
        for r in same.to_pylist():
            yield r["part"], r["count_all"] * table[r["mask"]]

    def of_sums(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
        for name, number in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield name, int.from_bytes(number.as_py(), "little")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, number in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(number.as_py(), dtype="<u8").astype(np.int64).reshape(-1, len(names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(counts), pa.string()), pa.array(["".join(o) for o in orders for _ in o]),
                     pa.array(list(range(1, n + 1)) * len(orders), pa.int32()), *map(pa.array, counts.T.copy())],
                    ["part", "filter_order", "step", *names])

    mask = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate([*filters, *losses])), F.lit(0))
    sums, add = "part string, counters binary", _added(size, of_sums)
    masks = rows.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"))
    by_task = masks.mapInArrow(_added(size, of_masks), sums)
    # One part may hold most rows: its tasks' sums meet in 64 groups first.
    by_group = by_task.repartition("part", F.spark_partition_id() % 64).mapInArrow(add, sums)
    return by_group.repartition("part").mapInArrow(add, sums).mapInArrow(
        unpack, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in names))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of filters A to E on whole documents, per language.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels`` gives quality 1 and
    toxic 1.  Documents without label are neither; if an id has several labels, one is enough.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    return interactions(with_failures(docs).join(marks, "doc_id", "left"), list("ABCDE"), ["good_lost", "toxic_lost"])


#: The same counts, for DuckDB.
AUDIT_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words FROM t),
marks AS (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id),
d AS (SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, {
        'A': len(words) < 100, 'B': 100 * len(list_distinct(words)) < 80 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'), 'E': coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)} AS f
      FROM w LEFT JOIN marks USING (doc_id)),
masks AS (SELECT part, concat(CASE WHEN f.A THEN 'A' END, CASE WHEN f.B THEN 'B' END, CASE WHEN f.C THEN 'C' END,
                              CASE WHEN f.D THEN 'D' END, CASE WHEN f.E THEN 'E' END) AS failed,
                 count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM d GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
           FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
          FROM orders, range(1, 6) r(step)),
outcomes AS (SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') <> failed AS gone FROM masks, steps),
counts AS (
  SELECT part, filter_order, step, letter, coalesce(sum(n) FILTER (NOT fails AND NOT gone), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (fails AND NOT gone), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (fails AND gone), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (failed = letter), 0)::BIGINT AS unique_fails,
         coalesce(sum(good) FILTER (fails AND NOT gone), 0)::BIGINT AS good_lost,
         coalesce(sum(toxic) FILTER (fails AND NOT gone), 0)::BIGINT AS toxic_lost
  FROM outcomes GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, good_lost, toxic_lost FROM counts
"""
