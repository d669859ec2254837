"""Length buckets with the least padding, and batches of a token budget inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.shingles import count_words
from eddy.session import ship_package

#: Rows that one task numbers at a time.
SLICE_ROWS = 5_000


def rounded(length: Column) -> Column:
    """Lengths above 512 rounded up to 8 binary digits, so that a histogram has a few thousand bins at most."""
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 8, F.lit(0)))
    return (F.ceil(length / unit) * unit).cast("long")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``lengths`` ascend.  The best cost of covering the first j lengths with b ranges follows
    from the best costs with b - 1 ranges.
    """
    n, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    n, tokens = (np.concatenate([[0], x]).astype(float) for x in (n, tokens))
    size = len(lengths)
    best = np.concatenate([[0.0], np.full(size, np.inf)])
    choice = []
    for _ in range(min(buckets, size)):
        new, cut = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
        new[0] = 0
        for j in range(1, size + 1):
            cost = best[:j] + lengths[j - 1] * (n[j] - n[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(np.argmin(cost))
            new[j] = cost[cut[j]]
        best = new
        choice.append(cut)
    bounds, j = [], size
    for cut in reversed(choice):
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
        j = cut[j]
    return sorted(bounds)


def word_count(text: Column | str) -> Column:
    """Words of a text; 0 for a null."""
    return F.arrow_udf(count_words, "long")(text)


def pack(docs: DataFrame, length: Column, token_budget: int = 65_536, buckets: int = 16,
         id_col: str = "doc_id") -> DataFrame:
    """Place every row in a batch of rows of similar length.

    ``length`` gives a row's tokens (null counts as 0).  Adds ``n_tokens``; ``padded_length``,
    the upper bound of the row's length bucket; ``batch``, numbered from 0 within a bucket;
    and ``slot`` within the batch; columns of these names are replaced.  A batch holds as many
    rows as fit the budget when padded, one at least, and only the last batch of a bucket is
    not full.  No row is cut or dropped; repeated rows get slots of their own.
    """
    ship_package(docs.sparkSession)
    added = ("n_tokens", "padded_length", "batch", "slot")
    docs = docs.select(F.struct(*(F.col(c) for c in docs.columns if c not in added)).alias("doc"),
                       F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"),
                       F.xxhash64(F.col(id_col)).alias("draw"))
    histogram = sorted((r["length"], r["count"]) for r in
                       docs.groupBy(rounded(F.col("n_tokens")).alias("length")).count().collect())
    lengths, counts = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    bounds = best_bounds(lengths, counts, buckets) or [0]
    bucket_rows = [int(counts[(lengths <= b) & (lengths > a)].sum()) for a, b in zip([-1, *bounds], bounds)]

    padded, slices = F.lit(bounds[-1]), F.lit(bucket_rows[-1] // SLICE_ROWS + 1)
    for bound, rows in list(zip(bounds, bucket_rows))[-2::-1]:
        fits = F.col("n_tokens") <= bound
        padded = F.when(fits, F.lit(bound)).otherwise(padded)
        slices = F.when(fits, F.lit(rows // SLICE_ROWS + 1)).otherwise(slices)
    dealt = docs.withColumns({"padded_length": padded.cast("long"), "slice": F.pmod("draw", slices)})

    part = Window.partitionBy("padded_length", "slice")
    before = Window.partitionBy("padded_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("padded_length", "slice").count()
               .select("padded_length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    numbered = dealt.withColumn("at", F.row_number().over(part.orderBy("draw")) - 1).join(offsets, ["padded_length", "slice"])
    at, rows = F.col("at") + F.col("offset"), F.greatest(F.lit(1), F.floor(token_budget / F.greatest("padded_length", F.lit(1))))
    return numbered.select("doc.*", "n_tokens", "padded_length", F.floor(at / rows).alias("batch"), (at % rows).alias("slot"))
