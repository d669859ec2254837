"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed a batch at a time.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; ASCII capitals count as small letters.  A text's set holds its
distinct runs of ``k`` words; a text with fewer words has its whole word sequence as
its only member, and a text without words (or a null) has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer single text is worked on alone.
CHUNK_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_rng = np.random.Generator(np.random.PCG64(20240311))
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` positions at least."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES) + 1
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def _word_bounds(buf: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last."""
    n = len(buf)
    inside = ~separator[buf]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < n)]
    before[cuts] = False
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(buf: np.ndarray, bounds: np.ndarray,
                separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that lie at ``bounds`` in ``buf``, and each text's first word.

    ``separator`` says for each byte value whether it separates words.
    """
    n = len(buf)
    starts, ends = _word_bounds(buf, bounds, separator)
    up, down = _powers(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[buf] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def _chunk_sets(buf: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    words, first = word_hashes(buf, bounds)
    count = np.diff(first)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    runs = np.zeros(len(words), dtype=np.uint64)
    factor = [np.uint64(pow(0xD6E8FEB86659FD93, j + 1, 2**64)) for j in range(k)]
    for j in range(k):
        runs += padded[j:j + len(words)] * factor[j]
    short = np.flatnonzero((count > 0) & (count < k))
    for i in short:  # fewer than k words: one member for the whole sequence
        own = words[first[i]:first[i + 1]]
        runs[first[i]] = np.uint64(len(own)) + sum((w * f for w, f in zip(own, factor)), np.uint64(0))
    runs = mix(runs).view(np.int64)
    sizes = np.where(count >= k, count - k + 1, np.minimum(count, 1))
    owner_end = np.repeat(first[:-1] + sizes, count)
    runs = runs[np.arange(len(runs)) < owner_end]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for s, e in zip(ends[:-1], ends[1:]):
        runs[s:e].sort()
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = runs[1:] != runs[:-1]
    fresh[ends[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return runs[fresh], kept[ends]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of ``texts`` as (first row, bytes, offsets of the rows in them)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, members, offsets) for consecutive rows of ``texts``.

    Row ``first + i`` has the set ``members[offsets[i]:offsets[i + 1]]``, in ascending order.
    """
    with np.errstate(over="ignore"):
        for row, data, bounds in text_chunks(texts):
            yield row, *_chunk_sets(data, bounds, k)


def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text; 0 for a null."""
    found = [np.diff(np.searchsorted(_word_bounds(data, bounds, WHITE_SPACE)[0], bounds)) for _, data, bounds in text_chunks(texts)]
    return pa.array(np.concatenate([*found, np.zeros(0, dtype=np.int64)]), pa.int64())
