"""Licence notices in texts, found by the Dice coefficient of word bigrams."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.licence_variants import VARIANTS, variant
from eddy.llm.shingles import mix, text_chunks, word_hashes
from eddy.session import ship_package

_GNU_HEADER = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation; {version}. This {what} is distributed in the hope that it will be useful, but WITHOUT "
    "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
    "{name} for more details.")


def _gnu(short: str, name: str, version: str) -> dict[str, list[str]]:
    """Notices and file headers of one version of a GNU licence, alone and with later ones."""
    header = lambda terms: [_GNU_HEADER.format(what=what, name=name, version=terms)
                            for what in (["library", "program"] if short == "LGPL" else ["program"])]
    whole = version if "." in version else f"{version}.0"
    return {
        f"{short}-{whole}-only": [
            f"This work is licensed under the GNU {name}, version {version}", f"Licensed under the GNU {name} v{version}",
            f"Licensed under the GNU {name} version {version}", f"Licensed under the {short} version {version}",
            f"Licensed under the {short} v{version}", f"Licensed under the {short}-{whole} license",
            *header(f"version {version} of the License"), *header(f"version {version}")],
        f"{short}-{whole}-or-later": [
            f"Licensed under the GNU {name}, version {version} or later",
            f"Licensed under the GNU {name} v{version} or later", f"Licensed under the {short} version {version} or later",
            f"Licensed under the {short} v{version} or later",
            *header(f"either version {version} of the License, or (at your option) any later version")],
    }


def _creative_commons(short: str, name: str) -> list[str]:
    return [f"This work is licensed under a Creative Commons {name} 4.0 International License",
            f"Licensed under the Creative Commons {name} 4.0 International License", f"Licensed under CC {short} 4.0",
            f"This work is licensed under {short} 4.0", f"Licensed under a Creative Commons {name} 4.0 license"]


#: Short notices and standard file headers by SPDX identifier; whole texts are in the folder ``licence_texts``.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0", "Licensed under the Apache License 2.0",
        "Licensed under the Apache 2.0 License", "Released under the Apache License 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."],
    "BSD-2-Clause": ["Licensed under the 2-Clause BSD License", "Licensed under the BSD 2-Clause License",
                     "Licensed under the Simplified BSD License"],
    "BSD-3-Clause": ["Licensed under the 3-Clause BSD License", "Licensed under the BSD 3-Clause License",
                     "Licensed under the New BSD License",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal", "Licensed under CC0 1.0 Universal",
                "Released under CC0 1.0"],
    **_gnu("GPL", "General Public License", "2"),
    **_gnu("GPL", "General Public License", "3"),
    **_gnu("LGPL", "Lesser General Public License", "2.1"),
    **_gnu("LGPL", "Lesser General Public License", "3"),
    **_gnu("AGPL", "Affero General Public License", "3"),
    "ISC": ["Released under the ISC License", "Licensed under the ISC License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Distributed under the MIT License",
            "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0", "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "Unlicense": ["Released under the Unlicense license", "This is free and unencumbered software released into the public domain"],
}


def known_templates() -> dict[str, list[str]]:
    """``NOTICES`` and the whole texts: with and without what stands before the terms of short ones."""
    out = {name: list(texts) for name, texts in NOTICES.items()}
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms = [text[text.index(start):] for start in ("Permission ", "Redistribution and use") if start in text[:200]]
        out.setdefault(path.stem, []).extend(terms[:1] or [text])
    for name, (relative, passages, names) in VARIANTS.items():
        out.setdefault(name, []).append(variant(out[relative][-1], passages, names))
    return out


#: Words are runs of letters and digits: every other ASCII character separates them.
_NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def bigrams(buf: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word pairs of each text, and where each text's pairs start."""
    words, first = word_hashes(buf, bounds, _NOT_WORD)
    pairs = mix(words * np.uint64(0x9E3779B97F4A7C15) + np.append(words[1:], np.uint64(0)))
    last = np.zeros(len(words), dtype=bool)
    last[first[1:][first[1:] > first[:-1]] - 1] = True  # the last word of a text starts no pair
    kept = np.concatenate([[0], np.cumsum(~last)])
    return pairs[~last], kept[first]


class Template:
    """The places in one text of the bigrams that it shares with a template of ``size`` bigrams."""

    def __init__(self, at: np.ndarray, pairs: np.ndarray, times: np.ndarray, size: int, least: float) -> None:
        """``times`` says how often the template has each of ``pairs``: a stretch shares no more of them."""
        self.at, self.size, self.least = at, size, least
        self.longest = int(size * (2 - least) / least)  # no longer stretch can reach ``least``
        order = np.argsort(pairs, kind="stable")
        back = np.arange(len(order)) - times[order]
        again = back >= np.searchsorted(pairs[order], pairs[order])
        self.before = np.full(len(at), -1)  # a stretch from there or earlier has the bigram too often
        self.before[order[again]] = order[back[again]]

    def starts(self) -> np.ndarray:
        """The places with enough shared bigrams behind them."""
        ends = np.searchsorted(self.at, self.at + self.longest)
        return np.flatnonzero(ends - np.arange(len(self.at)) >= fewest(self.size, self.least))

    def best(self, i: int, limit: float = np.inf) -> tuple[float, int]:
        """Dice and pairs of the stretch from place ``i`` that is most like the template and ends before ``limit``."""
        end = np.searchsorted(self.at, min(self.at[i] + self.longest, limit))
        length = self.at[i:end] - self.at[i] + 1
        dice = 2 * np.cumsum(self.before[i:end] < i) / (length + self.size)
        j = np.argmax(dice)
        return float(dice[j]), int(length[j])


def fewest(size: int | np.ndarray, least: float) -> float | np.ndarray:
    """Bigrams that a stretch must share with a template of ``size`` bigrams to reach ``least``."""
    return least * size / (2 - least) - 1e-9


def _scan(templates: list[tuple[str, str]], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            own = []
            for _, text in templates:
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                own.append(bigrams(data, np.array([0, len(data)]))[0])
            known = np.unique(np.concatenate(own))
            member = np.stack([np.bincount(np.searchsorted(known, pairs), minlength=len(known)) for pairs in own], axis=1)
            names = [name for name, _ in templates]
            table = np.zeros(1 << 20, dtype=bool)
            table[known & np.uint64(0xFFFFF)] = True
            for batch in batches:
                rows = []
                for first, data, bounds in text_chunks(batch.column(1)):
                    pairs, starts = bigrams(data, bounds)
                    hits = np.flatnonzero(table[pairs & np.uint64(0xFFFFF)])
                    codes = np.minimum(np.searchsorted(known, pairs[hits]), len(known) - 1)
                    true = known[codes] == pairs[hits]
                    hits, codes = hits[true], codes[true]
                    cuts = np.searchsorted(hits, starts)
                    for i in np.flatnonzero(np.diff(cuts)):
                        part = slice(cuts[i], cuts[i + 1])
                        rows += [(first + int(i), *found)
                                 for found in _notices(hits[part] - starts[i], codes[part], names, member, least)]
                at, *rest = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())),
                     *(pa.array(x, t) for x, t in zip(rest, (pa.string(), pa.float64(), pa.int64(), pa.int64())))],
                    ["id", "licence", "dice", "first_word", "n_words"])

    return run


def _notices(at: np.ndarray, codes: np.ndarray, names: list[str], member: np.ndarray, least: float) -> list[tuple]:
    """The best notice of each licence in one text.

    ``codes`` are the rows in ``member`` of the bigrams at the places ``at``; its columns say how
    often each template has them.  Of stretches that
    overlap, that with the most shared bigrams stays, less those that only one side has.  A
    stretch that runs into a better one is tried again with an end before it.
    """
    sizes = member.sum(axis=0)
    some, counts = np.unique(codes, return_counts=True)
    shared = np.minimum(member[some], counts[:, None]).sum(axis=0)
    open_, views = [], {}

    def add(t: int, i: int, limit: float = np.inf) -> None:
        dice, length = views[t].best(i, limit)
        if dice >= least:
            heappush(open_, ((1 - 1.5 * dice) * (length + views[t].size), names[t], int(views[t].at[i]), t, i, dice, length))

    for t in np.flatnonzero(shared >= fewest(sizes, least)):
        times = member[codes, t]
        mine = times > 0
        views[t] = Template(at[mine], codes[mine], times[mine], int(sizes[t]), least)
        for i in views[t].starts():
            add(t, int(i))
    taken: list[tuple[int, int]] = []
    best: dict[str, tuple] = {}
    while open_:
        _, name, start, t, i, dice, length = heappop(open_)
        after = bisect(taken, (start, np.inf))
        if after and taken[after - 1][1] > start:
            continue
        if after < len(taken) and taken[after][0] < start + length:
            add(t, i, taken[after][0])
            continue
        taken.insert(after, (start, start + length))
        best[name] = min(best.get(name, (0.0,)), (-dice, start, length + 1))
    return [(name, -dice, start, words) for name, (dice, start, words) in best.items()]


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in whole texts: one row per document and licence found.

    ``templates`` holds notices, file headers and whole licences by name (``known_templates``
    if not given).  Texts and templates are lower-cased (A-Z) and stripped of punctuation.  A notice is the
    stretch of words most like its template; its ``dice`` coefficient over word
    bigrams is ``least`` or more.  Returns the id, ``licence``, ``dice``, ``first_word`` (from
    0) and ``n_words`` of the licence's best notice.  Documents without notices, null and empty texts give no rows;
    repeated rows give repeated results.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    pairs = [(name, text) for name, texts in (templates or known_templates()).items() for text in texts]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(pairs, least), f"id {kind}, licence string, dice double, first_word long, n_words long"
    ).withColumnRenamed("id", id_col)
