"""Vectors as a few bytes: each of their parts becomes the number of an entry in a codebook.

Components are whole numbers, so in one dimension a batch of vectors holds few distinct
values.  These are the dimension's dictionary.  The squared difference of each of them to
every codebook entry is tabulated once; the distances of a vector's part are then rows of
these tables, gathered by dictionary code and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.storage import stored
from eddy.llm.vectors import usable
from eddy.session import ship_package

SCALE = 1024
#: Vectors whose distances are added up at once.
ROWS = 512
#: Tasks that the rows of one label spread over when its errors are joined back.
SPREAD = 32


@dataclass(frozen=True)
class Codebooks:
    """Whole numbers by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vector: Column | str, scale: int = SCALE) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part the nearest entry (the first of equally near ones) and its squared distance."""
    parts, entries, width = books.shape
    if len(vectors):
        reach = max(int(vectors.max()), int(books.max())) - min(int(vectors.min()), int(books.min()))
        if reach * reach * width * parts >= 1 << 63:
            raise ValueError("components are too large: squared distances must fit into 64 bits")
        number = np.int32 if reach * reach * width < 1 << 31 else np.int64
    best = np.zeros((len(vectors), parts), dtype=np.int64)
    error = np.zeros((len(vectors), parts), dtype=np.int64)
    for part in range(parts if len(vectors) else 0):
        tables, codes = [], []
        for i in range(width):
            values, code = np.unique(vectors[:, part * width + i], return_inverse=True)
            tables.append(((values[:, None] - books[part, :, i]) ** 2).astype(number))
            codes.append(code)
        for at in range(0, len(vectors), ROWS):
            distance = tables[0][codes[0][at:at + ROWS]]
            for table, code in zip(tables[1:], codes[1:]):
                distance += table[code[at:at + ROWS]]
            best[at:at + ROWS, part] = distance.argmin(axis=1)
            error[at:at + ROWS, part] = distance.min(axis=1)
    return best, error


def _means(numbers: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0))
            slots = nearest_entries(vectors, books)[0] + np.arange(parts) * entries
            np.add.at(total, slots.ravel(), vectors.reshape(-1, width))
            count += np.bincount(slots.ravel(), minlength=len(count))
        used = np.flatnonzero(count)
        offsets = np.arange(len(used) + 1, dtype=np.int32) * width
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.ListArray.from_arrays(offsets, total[used].ravel())],
                                         ["slot", "count", "sums"])

    found = (numbers.select("numbers").mapInArrow(sums, "slot long, count long, sums array<long>").groupBy("slot")
             .agg(F.sum("count").alias("count"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")))
    fresh = books.reshape(-1, width).copy()
    for r in found.collect():  # one row per entry at most
        fresh[r["slot"]] = np.array(r["sums"]) // r["count"]
    return fresh.reshape(books.shape)


def fit_codebooks(numbers: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for vectors of whole numbers: columns ``vec_id`` and ``numbers``, without nulls in the latter.

    They start as the parts of the ``entries`` vectors with the smallest ids (equal ids: the smaller
    vectors; null ids last) and are then fitted to all vectors, ``rounds`` times.  None without vectors.
    """
    ship_package(numbers.sparkSession)
    # The ids alone say how far the first vectors reach, so that tasks don't all hand over whole vectors.
    ids = numbers.select("vec_id").orderBy(F.asc_nulls_last("vec_id")).limit(entries).agg(F.max("vec_id"), F.count("vec_id")).first()
    within = numbers.where(F.col("vec_id") <= ids[0]) if ids[1] == entries else numbers
    first = within.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).select("numbers").collect()
    if not first:
        return None
    books = np.array([r["numbers"] for r in first], dtype=np.int64)
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _means(numbers, books)
    return Codebooks(books)


def encode(numbers: DataFrame, books: Codebooks) -> DataFrame:
    """All columns but ``numbers``, and ``code`` (two hex digits per part) and ``error`` (squared distance to the entries)."""
    parts = books.entries.shape[0]
    digits = np.array([f"{i:02x}" for i in range(256)])

    def codes(vectors: pa.Array) -> pa.Array:
        best, error = nearest_entries(_matrix(vectors), books.entries)
        text = digits[best[:, 0]]
        for part in range(1, parts):
            text = np.char.add(text, digits[best[:, part]])
        return pa.StructArray.from_arrays([pa.array(text.tolist(), pa.string()), pa.array(error.sum(axis=1))], ["code", "error"])

    coded = numbers.withColumn("_coded", F.arrow_udf(codes, "code string, error long")("numbers"))
    return coded.select(*(c for c in numbers.columns if c != "numbers"), "_coded.code", "_coded.error")


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors: columns ``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Reads ``vec_id``, ``embedding`` and ``label``.  Rows whose vector is null or empty, or holds null
    or non-finite components, are left out.  The others must have one length, a multiple of four.
    Repeated rows are coded one by one.  ``label_error`` is the error of all vectors with the
    row's label; those without label count together.
    """
    numbers = stored(vectors.where(usable("embedding")).select("vec_id", "label", whole_numbers("embedding").alias("numbers")),
                     "vector-numbers")
    books = fit_codebooks(numbers)
    if books is None:
        return numbers.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")),
                              F.lit("").alias("codebooks_sha256"))
    coded = stored(encode(numbers, books), "vector-codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumn(
        "_spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).withColumnRenamed("label", "_label")
    spread = coded.withColumn("_part", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SPREAD)).cast("int"))
    return (spread.join(totals, F.col("label").eqNullSafe(F.col("_label")) & (F.col("_part") == F.col("_spread")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
