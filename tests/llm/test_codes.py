"""Vector codes against plain distances to every codebook entry."""

from __future__ import annotations

import random
from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pytest

from eddy.llm.codes import compress, nearest_entries

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _plain(rows):
    """The codes of all usable rows, worked out one distance at a time."""
    kept = [(r[0], [floor(1024 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows
            if r[1] and all(x is not None and abs(x) < inf for x in r[1])]
    width = len(kept[0][1]) // 4
    start = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:256]
    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for part in range(4):
        own = [r[1][part * width:(part + 1) * width] for r in kept]
        book = [r[1][part * width:(part + 1) * width] for r in start]
        for rounds_left in range(4, -1, -1):
            near = [min((sum((a - b) ** 2 for a, b in zip(v, entry)), i) for i, entry in enumerate(book)) for v in own]
            if rounds_left:
                for i in range(len(book)):
                    mine = [v for v, (_, n) in zip(own, near) if n == i]
                    if mine:
                        book[i] = [sum(c) // len(mine) for c in zip(*mine)]
        codes = [c + f"{i:02x}" for c, (_, i) in zip(codes, near)]
        errors = [e + d for e, (d, _) in zip(errors, near)]
        books += [str(x) for entry in book for x in entry]
    by_label = {}
    for r, e in zip(kept, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + e
    digest = sha256(",".join(books).encode()).hexdigest()
    return [(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(kept, codes, errors)]


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_plain_distances(spark, n):
    draw = random.Random(n)
    rows = [(i * 3, [draw.gauss(0, 0.2) for _ in range(8)], draw.choice([None, 1, 1, 1, 2]), "clash") for i in range(n)]
    rows += [(1, None, 1, ""), (2, [], 1, ""), (4, [None] + [0.1] * 7, 1, ""), (5, [nan] * 8, 1, ""), (7, [inf] * 8, 1, ""),
             rows[0], rows[1], (rows[2][0], [0.5] * 8, 2, ""), (None, [0.25] * 8, 2, "")]
    got = compress(spark.createDataFrame(rows, VECTORS).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_plain(rows), key=str)


def test_no_vectors_give_no_codes(spark):
    got = compress(spark.createDataFrame([(1, None, 1, "")], VECTORS))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and got.isEmpty()


def test_wide_components_stay_exact():
    vectors = np.array([[3 * 10**8, 0, 0, 0], [0, 1, 0, 0]])
    best, error = nearest_entries(vectors, np.zeros((4, 1, 1), dtype=np.int64))
    assert error.tolist() == [[9 * 10**16, 0, 0, 0], [0, 1, 0, 0]]
    with pytest.raises(ValueError, match="too large"):
        nearest_entries(vectors * 100, np.zeros((4, 1, 1), dtype=np.int64))
