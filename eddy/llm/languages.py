"""Languages of a text, as a mixture: how much of it each language explains best.

Every letter counts with its two neighbours (a three-letter gram; anything but a letter is a
gap).  Each language has its own distribution of grams.  Expectation maximisation finds the
shares of the languages that make a text's grams most likely.  A language is part of the
answer only if it raises the log-likelihood by more than a penalty, which grows with the
logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.shingles import mix
from eddy.session import ship_package

UNKNOWN = "und"
SLOTS = 1 << 16
#: Characters worked on at once; a longer single text is worked on alone.
CHUNK = 1 << 18
#: Part of a gram's likelihood that comes from all languages together, so that a gram new to one doesn't rule it out.
SHARED = 0.1
#: Gain in log-likelihood that a further language must bring, per unit of log(letters): half a unit for
#: its share, three times as much because every letter lies in three grams.
PENALTY = 1.5
STEPS = 20
HELD_LANGUAGES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and the probability of every gram slot (row) in each."""

    names: tuple[str, ...]
    grams: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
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


def gram_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text (by position in ``texts``) and the gram slot of every letter."""
    chars = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[chars]
    code = np.where(letter, chars, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    with np.errstate(over="ignore"):
        slots = mix((code[at - 1] << np.uint64(42)) | (code[at] << np.uint64(21)) | code[at + 1]) % np.uint64(SLOTS)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return np.searchsorted(starts, at, "right") - 1, slots.astype(np.int64)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and slot: its letters in the task's texts."""
    counts: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for name, found in counts.items():
            slots = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slots), pa.string()), pa.array(slots), pa.array(found[slots])],
                                             ["lang", "slot", "letters"])

    for batch in batches:
        names, at = batch.column(1).to_pylist(), 0
        for texts in _chunks(batch.column(0)):
            row, slots = gram_slots(texts)
            own, index = np.unique(np.array(names[at:at + len(texts)], dtype=object), return_inverse=True)
            for i, name in enumerate(own):
                counts.setdefault(name, np.zeros(SLOTS, dtype=np.int64))
                counts[name] += np.bincount(slots[index[row] == i], minlength=SLOTS)
            at += len(texts)
        if len(counts) > HELD_LANGUAGES:
            yield from rows()
            counts.clear()
    yield from rows()


def fit_languages(examples: DataFrame, max_languages: int = 200) -> LanguageModel | None:
    """Learn from all rows with a text and a language: columns ``text`` and ``lang``.

    A model keeps 65,536 numbers per language, so it holds at most ``max_languages``: those with the
    most rows (equally frequent ones in alphabetical order).  None if no text has a letter.
    """
    ship_package(examples.sparkSession)
    known = examples.where("text is not null and lang is not null").select("text", "lang")
    names = [r["lang"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()]
    grams = known.where(F.col("lang").isin(names)).mapInArrow(_gram_counts, "lang string, slot long, letters long")
    found = grams.groupBy("lang", "slot").agg(F.sum("letters").alias("letters")).toPandas()
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.zeros((SLOTS, len(languages)))
    counts[found["slot"], np.searchsorted(languages, found["lang"])] = found["letters"]
    own = counts / counts.sum(axis=0)
    everywhere = (own.mean(axis=1, keepdims=True) + 1 / SLOTS) / 2
    return LanguageModel(tuple(languages), (1 - SHARED) * own + SHARED * everywhere)


def _mixture(likely: np.ndarray, count: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares after expectation maximisation, and each text's log-likelihood; a share of 0 stays 0.

    ``likely`` and ``count`` have a row per text and gram, texts one after another from ``starts``.
    """
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(count))))
    letters = np.add.reduceat(count, starts)[:, None]
    for _ in range(STEPS):
        parts = likely * shares[text]
        shares = np.add.reduceat(parts * (count / parts.sum(axis=1))[:, None], starts) / letters
    return shares, np.add.reduceat(count * np.log((likely * shares[text]).sum(axis=1)), starts)


def language_shares(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Per text the share of every language; all are 0 for a text without letters."""
    row, slots = gram_slots(texts)
    result = np.zeros((len(texts), len(model.names)))
    if not len(row):
        return result
    pairs, count = np.unique(row * SLOTS + slots, return_counts=True)
    row, likely = pairs // SLOTS, model.grams[pairs % SLOTS]
    present, starts = np.unique(row, return_index=True)
    penalty = PENALTY * np.log(np.add.reduceat(count, starts))
    alone = np.add.reduceat(count[:, None] * np.log(likely), starts)
    best = alone.max(axis=1)
    first = alone.argmax(axis=1)
    result[present, first] = 1
    every, most = _mixture(likely, count, starts, np.full(alone.shape, 1 / alone.shape[1]))
    every[np.arange(len(every)), first] = 2  # the best single language comes first in every set
    ranks = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    ends = np.append(starts[1:], len(count))
    for size in range(2, len(model.names) + 1):
        # No set is likelier than all languages together: only texts that can still gain go on.
        open_ = np.flatnonzero(most - penalty * (size - 1) > best)
        if not len(open_):
            break
        lengths = ends[open_] - starts[open_]
        begins = np.cumsum(lengths) - lengths
        chosen = np.arange(lengths.sum()) + np.repeat(starts[open_] - begins, lengths)
        shares, value = _mixture(likely[chosen], count[chosen], begins, (ranks[open_] < size) / size)
        value -= penalty[open_] * (size - 1)
        better = value > best[open_]
        result[present[open_[better]]] = shares[better]
        best[open_[better]] = value[better]
    return result


def languages(text: Column | str, model: LanguageModel | None) -> Column:
    """The languages of a text: a struct of ``lang``, ``score`` and ``shares``.

    ``shares`` maps each language found to its part of the letters, ``lang`` is that with the
    largest part (the first by name if equal) and ``score`` this part.  A text that is null or has no
    letter, and any text without a model, has the language ``und``, score 0 and no shares.
    """
    kind = "lang string, score double, shares map<string, double>"
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.create_map().cast("map<string, double>").alias("shares"))
    names = np.array([*model.names, UNKNOWN])

    def find(texts: pa.Array) -> pa.Array:
        shares = np.concatenate([np.zeros((0, len(model.names))), *(language_shares(chunk, model) for chunk in _chunks(texts))])
        score = shares.max(axis=1, initial=0)
        main = np.where(score > 0, shares.argmax(axis=1), len(model.names))
        row, column = np.nonzero(shares)
        offsets = np.searchsorted(row, np.arange(len(shares) + 1)).astype(np.int32)
        maps = pa.MapArray.from_arrays(offsets, pa.array(names[column].tolist(), pa.string()), pa.array(shares[row, column]))
        return pa.StructArray.from_arrays([pa.array(names[main].tolist(), pa.string()), pa.array(np.minimum(score, 1.0)), maps],
                                          ["lang", "score", "shares"])

    return F.arrow_udf(find, kind)(text)
