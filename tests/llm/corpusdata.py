"""Small invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "ren") for b in ("s", "nd", "lt") for c in ("a", "e", "ik", "om")]


def text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def with_edits(base: str, seed: int, edits: int) -> str:
    """``base`` with some of its words replaced by a word of no other text."""
    draw, words = random.Random(seed), base.split(" ")
    for at in draw.sample(range(len(words)), edits):
        words[at] = f"x{seed}x{at}"
    return " ".join(words)
