"""Token counts that follow edits without encoding a text again.

A document's text is cut into segments at places that no token can span: before a blank or
line feed that follows a visible character.  A segment tree holds the characters and tokens
of each segment and their sums.  An edit encodes only the segments that it touches, and the
next one where a cut is no longer safe, cuts them into segments of normal size again, and then
updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A segment is cut at the first safe place after so many characters.
SEGMENT_CHARS = 400
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "struct<chars:array<int>,tokens:array<int>>"
_CUT = re.compile(r"(?<=\S)[ \n]")


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoding from the content of a rank file."""
    merged = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merged, special_tokens={})


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default that of ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _segments(text: str) -> list[str]:
    """``text`` cut at the first safe place after every ``SEGMENT_CHARS`` characters."""
    cuts, at = [0], 0
    while at < len(text):
        cut = _CUT.search(text, at + SEGMENT_CHARS)
        at = cut.start() if cut else len(text)
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


class TokenTree:
    """Sums of characters and tokens over segments: node 1 is the root, 2i and 2i + 1 lie below i."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, count) -> TokenTree:
        return cls.over([(len(s), count(s)) for s in _segments(text)])

    @classmethod
    def over(cls, segments: list[tuple[int, int]]) -> TokenTree:
        """The tree over segments of so many characters and tokens."""
        size = 1 << max(0, len(segments) - 1).bit_length()
        leaves = segments + [(0, 0)] * (size - len(segments))
        tree = cls([0] * size + [c for c, _ in leaves], [0] * size + [t for _, t in leaves])
        for node in range(size - 1, 0, -1):
            tree._add(node)
        return tree

    def _add(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last used one for the end), and its first character."""
        node, start = 1, 0
        at = max(0, min(at, self.chars[1] - 1))
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded."""
        start = max(0, min(start, len(text)))
        end = max(start, min(end, len(text)))
        first, begin = self.find(start)
        last, stop = self.find(max(start, end - 1))
        stop += self.chars[last]
        grown = len(new) - (end - start)
        text = text[:start] + new + text[end:]
        safe = lambda at: at <= 0 or at >= len(text) or bool(_CUT.match(text, at))
        while not safe(begin):
            first, begin = self.find(begin - 1)
        while not safe(stop + grown):
            last, stop = self.find(stop)
            stop += self.chars[last]
        region = text[begin:stop + grown]
        fresh = [(len(s), count(s)) for s in _segments(region)]
        if len(fresh) > last - first + 1:  # more segments than leaves here: lay all leaves out anew
            pairs = list(zip(self.chars, self.tokens))
            whole = [p for p in pairs[self.leaves:first] + fresh + pairs[last + 1:] if p[0]]
            self.__dict__.update(vars(TokenTree.over(whole)))
            return text, len(region)
        fresh += [(0, 0)] * (last - first + 1 - len(fresh))
        self.chars[first:last + 1], self.tokens[first:last + 1] = map(list, zip(*fresh))
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add(node)
            low, high = low // 2, high // 2
        return text, len(region)


def _counter(ranks: bytes):
    encode = encoding(ranks).encode_ordinary
    return lambda text: len(encode(text))


def token_tree(text: Column | str, ranks: bytes) -> Column:
    """A text's segment tree as a struct of ``chars`` and ``tokens``; entry 1 of each is the whole text's sum.

    A null counts as an empty text.
    """
    def build(texts: pa.Array) -> pa.Array:
        count = _counter(ranks)
        trees = [TokenTree.of(t.as_py() or "", count) for t in texts]
        return pa.StructArray.from_arrays([pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                                           pa.array([t.tokens for t in trees], pa.list_(pa.int32()))], ["chars", "tokens"])

    return F.arrow_udf(build, TREE)(text)


def n_tokens(tree: Column | str) -> Column:
    """Tokens of the whole text that a segment tree stands for."""
    return F.element_at(F.col(tree)["tokens"] if isinstance(tree, str) else tree["tokens"], 2)


def edited(text: Column | str, tree: Column | str, edits: Column | str, ranks: bytes) -> Column:
    """A text and its tree after edits: a struct of ``text``, ``tree`` and ``encoded`` (characters encoded again).

    ``edits`` is an array of structs ``start``, ``end``, ``new``, applied in order; each counts
    characters of the text as the edits before it left it.  Places outside the text mean its
    nearest end.  A null text counts as empty, null edits as none, and a null ``new`` as a deletion.
    """
    def apply(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count, out = _counter(ranks), []
        for text, tree, changes in zip(texts, trees, edits):
            text, tree, encoded = text.as_py() or "", TokenTree(**tree.as_py()), 0
            for change in changes.as_py() or []:
                if change is not None:
                    text, more = tree.edit(text, change["start"] or 0, change["end"] or 0, change["new"] or "", count)
                    encoded += more
            out.append({"text": text, "tree": {"chars": tree.chars, "tokens": tree.tokens}, "encoded": encoded})
        kind = pa.struct([("text", pa.string()), ("tree", pa.struct([("chars", pa.list_(pa.int32())),
                                                                     ("tokens", pa.list_(pa.int32()))])),
                          ("encoded", pa.int64())])
        return pa.array(out, kind)

    return F.arrow_udf(apply, f"struct<text:string,tree:{TREE},encoded:long>")(text, tree, edits)
