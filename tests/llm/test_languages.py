"""Language shares on three invented languages, each with its own syllables."""

from __future__ import annotations

import random

import pytest

from eddy.llm.languages import fit_languages, languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "nes"], "bb": ["schr", "ung", "eit", "aff", "nes"], "cc": ["é", "oux", "ille", "ça", "lo"]}


def _text(language, seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(_text(name, i, 60), name) for name in SYLLABLES for i in range(12)] + [(None, "aa"), ("text", None), ("", "dd")]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string").repartition(4))


def _found(spark, texts, model):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    return [r["found"] for r in rows.select("i", languages("text", model).alias("found")).orderBy("i").collect()]


def test_new_texts_get_their_language(spark, model):
    texts = [(_text(name, seed, words), name) for name in SYLLABLES for seed in range(100, 130) for words in (3, 40, 2000)]
    found = _found(spark, [t for t, _ in texts], model)
    right = sum(f["lang"] == name for f, (_, name) in zip(found, texts))
    assert right >= 0.98 * len(texts) and all(0 < f["score"] <= 1 for f in found)


def test_mixed_texts_get_all_their_languages(spark, model):
    halves, quarter = _found(spark, [_text("aa", 7, 80) + "\n" + _text("bb", 8, 80), " ".join([_text("cc", 9, 300), _text("bb", 3, 100)])], model)
    assert set(halves["shares"]) == {"aa", "bb"} and sum(halves["shares"].values()) == pytest.approx(1)
    assert quarter["lang"] == "cc" and set(quarter["shares"]) == {"bb", "cc"} and 0.1 < quarter["shares"]["bb"] < 0.5


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.names == ("aa", "bb", "cc")
    for found in _found(spark, [None, "", " \n", "123 !? 4", "\U0001f600"], model) + _found(spark, ["text", None], None):
        assert tuple(found) == ("und", 0.0, {})


def test_nothing_to_learn_from(spark):
    assert fit_languages(spark.createDataFrame([("12", "aa"), (None, None)], "text string, lang string")) is None
    assert fit_languages(spark.createDataFrame([], "text string, lang string")) is None
