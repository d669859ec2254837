"""Exact top-k search by inner product, with bounds from segment statistics.

The inner product of two vectors is at most the sum, over segments of their components, of
``length * mean * mean + deviation * deviation``.  Few long segments give a coarse bound at
little cost, more and shorter ones a finer bound.  Vectors whose bound lies below the k-th
best score found so far are out; the others get exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.storage import stored
from eddy.llm.vectors import usable
from eddy.session import ship_package

#: Segments of each resolution, coarse to fine.
SEGMENTS = (2, 8, 16)
#: Rows of one block of queries and of one block of vectors.
QUERY_ROWS, VECTOR_ROWS = 16_384, 4_096
#: Queries compared with a block of vectors at once.
STEP_ROWS = 1_024


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations whose inner product bounds that of the vectors."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    parts = []
    for a, b in zip(edges[:-1], edges[1:]):
        mean = x[:, a:b].mean(axis=1)
        parts += [mean * np.sqrt(b - a), np.sqrt(((x[:, a:b] - mean[:, None]) ** 2).sum(axis=1))]
    return np.stack(parts, axis=1)


def block_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              k: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query id, vector id, score) of each query within a block of vectors.

    Scores below ``known``, for each query a score that ``k`` vectors elsewhere reach, may be left out.
    """
    size = max(int(x) for m in (queries, vectors) for x in (m.max(initial=0), -int(m.min(initial=0))))
    exact = float if size * size * queries.shape[1] < 2**53 else np.int64  # doubles hold such sums exactly
    q, v = queries.astype(exact), vectors.astype(exact)
    scores = lambda i, rows: (v[rows] @ q[i]).astype(np.int64)
    least = np.full(len(q), -np.inf) if known is None else known.astype(float)
    alive = ids[None, :] != query_ids[:, None]
    for segments in SEGMENTS:
        a, b = segment_statistics(queries.astype(float), segments), segment_statistics(vectors.astype(float), segments)
        bound = a @ b.T
        bound += 1e-9 * np.sqrt((a**2).sum(1))[:, None] * np.sqrt((b**2).sum(1))[None, :] + 1e-6
        bound[~alive] = -np.inf
        if segments == SEGMENTS[0] and alive.shape[1] > k:
            for i, rows in enumerate(np.argpartition(-bound, k, axis=1)[:, :k]):
                if alive[i, rows].all():
                    least[i] = max(least[i], scores(i, rows).min())
        alive &= bound >= least[:, None]
    found = []
    for i in range(len(q)):
        rows = np.flatnonzero(alive[i])
        s = scores(i, rows)
        best = np.lexsort((ids[rows], -s))[:k]
        found.append((np.full(len(best), query_ids[i]), ids[rows][best], s[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector, its own id left out.

    Components count as ``floor(scale * x)``, so scores are whole numbers and must fit a long.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id; a query with fewer partners has fewer rows.  Vectors that are null or empty or hold
    null or non-finite components take no part, nor do null ids; vectors are compared with
    those of the same length.  Repeated rows each count.  Other columns are ignored.

    Queries and vectors are dealt to blocks, and each pair of blocks meets in one task.  All
    queries meet the first block of vectors before the others: their k-th best scores there
    rule out most vectors of every other block by their statistics alone.
    """
    ship_package(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
                .where(F.col("id").isNotNull() & usable("v"))
                .select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
                        F.size("v").alias("dim")))

    blocks = [-(-df.count() // rows) or 1 for df, rows in ((queries, QUERY_ROWS), (vectors, VECTOR_ROWS))]
    q, v = whole(queries), whole(vectors)
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")  # as in the sequences: 1 and 1L go to different tasks
    q = q.withColumns({"qb": deal(blocks[0], 1), "vb": F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1)))})
    v = v.withColumns({"vb": deal(blocks[1], 2), "qb": F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1)))})

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, dtype=np.int64)] * 3
        if left.num_rows and right.num_rows:
            vectors, ids = _matrix(right), right.column("id").to_numpy()
            steps = [left.slice(at, STEP_ROWS) for at in range(0, left.num_rows, STEP_ROWS)]
            found = [np.concatenate(x) for x in zip(*(block_top(
                _matrix(step), step.column("id").to_numpy(), vectors, ids, k, step.column("known").to_numpy()) for step in steps))]
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    def met(q: DataFrame, v: DataFrame) -> DataFrame:
        keys = ["dim", "qb", "vb"]
        return q.groupBy(*keys).cogroup(v.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score long")

    found = met(q.where("vb = 0").withColumn("known", F.lit(-float("inf"))), v.where("vb = 0"))
    if blocks[1] > 1:
        found = stored(found, "first-block-scores")
        known = (found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").cast("double").alias("known"))
                 .where(F.col("n") == k).drop("n"))
        q = q.where("vb > 0").join(known, "id", "left").withColumn("known", F.coalesce("known", F.lit(-float("inf"))))
        found = found.union(met(q, v.where("vb > 0")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
