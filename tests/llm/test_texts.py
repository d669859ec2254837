"""Text operators of the corpus against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from corpusdata import text, with_edits
from pyspark.sql import functions as F

from eddy.llm import jaccard
from eddy.llm.boilerplate import line_spread, remove_boilerplate
from eddy.llm.components import components
from eddy.llm.licences import find_licences, known_templates
from eddy.llm.shingles import count_words, shingle_sets

DOCS = "doc_id long, text string, source string, id string, component string"


def shingles(value, k):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups(links, nodes):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_shingle_sets_have_the_right_sizes():
    texts = ["a b c d e", "A b  C\nd e a b c d", None, "", " \t ", "x", "x y", "É é a \x0b b", "a b c d " * 5, text(1, 900)]
    for k in (1, 4, 5):
        sizes = [n for _, _, offsets in shingle_sets(pa.array(texts), k) for n in np.diff(offsets)]
        assert sizes == [len(shingles(t, k)) for t in texts]
    assert count_words(pa.array(texts)).to_pylist() == [len((t or "").split()) for t in texts]


def test_components_of_chains_rings_and_copies(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, 3), (3, 9), (9, 5), (9, 5), (7, 7), (None, 2)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 3: 3, 5: 3, 9: 3}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("frequent", [256, 3])
@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80)])
def test_jaccard_groups_equal_brute_force(spark, monkeypatch, frequent, k, percent):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    passage = text(99, 40)
    texts = [None, "", "  ", "one", "One", "a b", "a b c", text(0, 3000), text(0, 3000) + " end"]
    for base in range(6):
        texts += [with_edits(text(base, 60 + 40 * base), 100 * base + i, i % 7) for i in range(14)]
    texts += [f"{text(500 + i, 60)} {passage}" for i in range(12)] + ["a b c d e f g", "a b c d e f g h"]
    rows = [(i, t, "s", "clash", None) for i, t in enumerate(texts)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in jaccard.similar_groups(spark.createDataFrame(rows, DOCS), k, percent).collect()}
    sets = [shingles(t, k) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = groups(links, range(len(sets)))
    assert found == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_jaccard_of_no_rows_and_null_ids(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, text(1, 30), None, None, None), (4, text(1, 30), None, None, None), (4, text(1, 30), None, None, None)]
    found = jaccard.similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (4, 4), (4, 4)]


def test_boilerplate_lines_go_and_the_rest_stays(spark):
    menu, near = "Home | About | Contact", "Share this page"
    rows = [(i, f"{text(i, 20)}\n {menu.upper() if i % 2 else menu} \n\n{text(50 + i, 9)}" + (f"\n{near}" if i < 9 else ""),
             f"s{i % 12}", None, None) for i in range(24)]
    rows += [(100, None, "s1", None, None), (101, "", None, None, None), (102, menu, "s1", None, None), (103, menu, None, None, None),
             (104, f"{menu}\n\n \n{menu}", "s2", None, None), (105, f"own\n{menu}", "s2", None, None)]
    found = {r["doc_id"]: r for r in remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    for i, own, *_ in rows[:24]:
        lines = own.split("\n")
        assert found[i]["text"] == "\n".join([lines[0], *lines[2:]]) and found[i]["lines_removed"] == 1
    assert [found[i]["text"] for i in range(100, 106)] == [None, "", "", "", "", "own"]
    assert [found[i]["lines_removed"] for i in range(100, 106)] == [0, 0, 1, 1, 2, 1]
    assert remove_boilerplate(spark.createDataFrame([], DOCS)).count() == 0


def test_line_spread_is_exact_near_the_threshold(spark):
    rows = [(line, f"site{s}") for line in range(8, 13) for s in range(line) for _ in range(3)] + [(99, f"t{s}") for s in range(400)]
    found = line_spread(spark.createDataFrame(rows, "line long, site string"), 10).collect()
    assert sorted(r["line"] for r in found) == [10, 11, 12, 99]


def test_licences_are_found_in_running_text(spark):
    rows = [(1, f"{text(1, 50)} LICENSED under the apache license version 2.0!\n{text(2, 50)}"), (2, text(3, 200)), (3, None),
            (4, ""), (5, "released under the MIT license. Licensed under CC BY-NC 4.0"), (6, "the"), (7, "Licensed under CC BY-SA 4.0.")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "licence").collect()
    assert [(r["doc_id"], r["licence"], r["dice"]) for r in found] == [
        (1, "Apache-2.0", 1.0), (5, "CC-BY-NC-4.0", 1.0), (5, "MIT", 1.0), (7, "CC-BY-SA-4.0", 1.0)]
    assert found[0]["first_word"] == 50
    worn = spark.createDataFrame([("a", "Licensed under the Apache License, Release 2.0")], "doc_id string, text string")
    assert [r["dice"] for r in find_licences(worn, {"Apache-2.0": ["Licensed under the Apache License, Version 2.0"]}, 0.7).collect()] == [pytest.approx(8 / 11)]
    assert find_licences(worn.where(F.lit(False))).count() == 0


def licences_of(spark, texts):
    found = {i: set() for i in range(len(texts))}
    for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r["doc_id"]].add(r["licence"])
    return [found[i] for i in range(len(texts))]


def test_whole_licences_headers_and_short_forms_are_found(spark):
    templates = [(name, t) for name, texts in known_templates().items() for t in texts]
    found = licences_of(spark, [f"{text(i, 30)}\n{t}\n{text(i + 1, 30)}" for i, (_, t) in enumerate(templates)])
    assert [(t[:90], own) for (name, t), own in zip(templates, found) if own != {name}] == []
    assert {"LGPL-2.1-only", "AGPL-3.0-or-later", "ISC", "BSD-2-Clause", "Unlicense"} <= {name for name, _ in templates}


def test_related_notices_in_one_text_are_all_found(spark):
    two = "This work is licensed under the GNU General Public License, version 2"
    three = "This project is licensed under the GNU General Public License, version 3"
    assert licences_of(spark, [f"{two}. {text(1, 40)} {three}", f"{three} {two} {three}"]) == [{"GPL-2.0-only", "GPL-3.0-only"}] * 2


def test_whole_texts_are_told_from_their_nearest_relatives(spark):
    names = ["GPL-3.0-only", "AGPL-3.0-only", "CC-BY-SA-4.0", "CC-BY-4.0", "CC-BY-NC-4.0"]
    whole = {name: max(known_templates()[name], key=len) for name in names}
    # Slightly worn copies, as they occur in documents.
    texts = [whole[name].replace("Section", "Sec.", 3).replace("version", "release", 2) for name in names]
    assert licences_of(spark, texts) == [{name} for name in names]
    assert "Remote Network Interaction" in whole["AGPL-3.0-only"] and "ShareAlike" not in whole["CC-BY-4.0"] + whole["CC-BY-NC-4.0"]


def test_pages_of_one_template_are_not_all_paired(spark, monkeypatch):
    paired = {}
    real = jaccard.stored

    def noted(df, name):
        out = real(df, name)
        paired[name] = paired.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(jaccard, "stored", noted)
    template = text(1, 170)
    rows = [(i, template + " " + " ".join(f"p{i}x{j}" for j in range(25)), None, None, None) for i in range(300)]
    found = jaccard.similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found)
    assert paired["open-signatures"] == 0 and paired["open-pairs"] == 0 and paired["hub-pairs"] < 600
