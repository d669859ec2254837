"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

A text's features are the n-grams of its small letters that occur in it at all.  Each is
scaled by how much more often toxic training texts have it than others (the logarithm of
the ratio), and a logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.shingles import mix
from eddy.llm.storage import stored
from eddy.session import ship_package

#: Lengths of the n-grams in characters, and log2 of the slots that they hash to; each length has its own quarter.
LENGTHS = (3, 4, 5, 6)
SLOT_BITS = 22
#: Characters worked on at once; a longer single text is worked on alone.
CHUNK = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Slots that count, in ascending order, the weight of each, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def _gram_slots(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the slot at every character, and the row of ``texts`` it lies in (or -1)."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(t) for t in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))
    rolling = np.zeros(len(chars), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        ahead = np.zeros(len(chars), dtype=np.uint64)
        ahead[:len(chars) - n + 1] = chars[n - 1:]
        rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + ahead + np.uint64(1)
        if n in LENGTHS:
            slots = (mix(rolling) >> np.uint64(66 - SLOT_BITS)).astype(np.int64)
            yield slots + (LENGTHS.index(n) << (SLOT_BITS - 2)), np.where(left >= n, row, -1)


def _small_chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        text = (text.as_py() or "").lower()
        if chunk and size + len(text) > CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def present_slots(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, slot) pairs of the texts, of slots where ``table`` is true."""
    found = [np.zeros(0, dtype=np.int64)]
    with np.errstate(over="ignore"):
        for slots, row in _gram_slots(texts):
            hit = table[slots] & (row >= 0)
            pairs = (row[hit] << SLOT_BITS) | slots[hit]
            pairs.sort()
            found.append(pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]])
    pairs = np.concatenate(found)
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot: the toxic and the other texts that have it."""
    every = np.ones(1 << SLOT_BITS, dtype=bool)
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int64)
    for batch in batches:
        toxic, at = batch.column(1).to_numpy(zero_copy_only=False), 0
        for texts in _small_chunks(batch.column(0)):
            row, slot = present_slots(texts, every)
            for label in (0, 1):
                np.add.at(counts[label], slot[toxic[at:at + len(texts)][row] == label], 1)
            at += len(texts)
    found = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, counts[0][found], counts[1][found])],
                                     ["slot", "clean", "toxic"])


def _features(slots: np.ndarray, ratios: np.ndarray):
    table = np.zeros(1 << SLOT_BITS, dtype=bool)
    table[slots] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _small_chunks(batch.column(0)):
                row, slot = present_slots(texts, table)
                dense = np.zeros((len(texts), len(slots)))
                column = np.searchsorted(slots, slot)
                dense[row, column] = ratios[column]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(slots), dense.ravel()), batch.column(1).slice(at, len(texts)).cast(pa.float64())],
                    ["features", "label"])
                at += len(texts)

    return run


def _sample(known: DataFrame, max_rows: int) -> DataFrame:
    """The ``max_rows`` rows with the smallest hashes of their text, copies included.

    Only hashes are sorted, so texts of all partitions never meet in one task, and copies
    of a text travel as one text and a number.
    """
    key = F.struct(F.xxhash64("text").alias("hash"), "toxic")
    lowest = stored(known.select(key.alias("key")), "toxicity-keys").orderBy("key").limit(max_rows)
    chosen = stored(lowest.groupBy("key").count(), "toxicity-chosen")
    last = chosen.agg(F.max("key.hash")).first()[0]
    if last is None:
        return known.limit(0)
    texts = known.where(F.xxhash64("text") <= last).groupBy(key.alias("key")).agg(F.first("text").alias("text"))
    return texts.join(chosen, "key").select("text", "key.toxic", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy")).drop(
        "copy").repartition(32)


def fit_toxicity(examples: DataFrame, max_rows: int = 12_000, max_features: int = 2_000,
                 min_texts: int = 5) -> ToxicityModel | None:
    """Learn from labelled texts: columns ``text`` and ``toxic`` (1 or 0; rows with a null are left out).

    At most ``max_rows`` rows are used, chosen by a hash of the text.  The model holds the
    ``max_features`` n-gram slots that tell the labels apart best among those that
    ``min_texts`` training texts have.  Returns None if no feature or only one label is there.
    """
    spark = examples.sparkSession
    ship_package(spark)
    train = stored(_sample(examples.where("text is not null and toxic in (0, 1)")
                           .select("text", F.col("toxic").cast("long").alias("toxic")), max_rows), "toxicity-examples")
    sizes = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 1)) - F.log((F.col("clean") + 1) / (sizes[0] + 1))
    best = (train.mapInArrow(_slot_counts, "slot long, clean long, toxic long").groupBy("slot")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(f"clean + toxic >= {min_texts}")
            .withColumn("ratio", ratio)
            .orderBy(F.desc(F.abs("ratio") * F.sqrt(F.greatest("clean", "toxic"))), "slot").limit(max_features).collect())
    if not best:
        return None
    slots, ratios = (np.array(x) for x in zip(*sorted((r["slot"], r["ratio"]) for r in best)))
    rows = train.mapInArrow(_features(slots, ratios), "features array<double>, label double")
    rows = stored(rows, "toxicity-features").select(array_to_vector("features").alias("features"), "label")
    fitted = LogisticRegression(regParam=1e-3, standardization=False, maxIter=60).fit(rows)
    return ToxicityModel(slots, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def toxicity(text: Column | str, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic; a null counts as an empty text. Without a model it is 0."""
    if model is None:
        return F.lit(0.0)
    table = []

    def score(texts: pa.Array) -> pa.Array:
        if not table:
            table.append(np.zeros(1 << SLOT_BITS, dtype=bool))
            table[0][model.slots] = True
        sums = [np.zeros(0)]
        for chunk in _small_chunks(texts):
            row, slot = present_slots(chunk, table[0])
            weights = model.weights[np.searchsorted(model.slots, slot)]
            sums.append(np.bincount(row, weights, minlength=len(chunk)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.intercept, -700, 700))))

    return F.arrow_udf(score, "double")(text)
