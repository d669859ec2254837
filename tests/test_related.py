"""Items that the same visitors saw, also when a few visitors saw nearly everything."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from eddy.plans import audience


def _save(spark, rows, folder):
    df = spark.createDataFrame(rows, "user_name string, url string")
    df.selectExpr("monotonically_increasing_id() AS seq", "user_name", "url", "'2024-01-01 00:00:00' AS access_time",
                  "timestamp'2024-01-01' AS arrival_ts").write.parquet(f"{folder}/page_views.parquet")
    return folder


@pytest.mark.parametrize("busiest", [0, 1, 3, 8])
def test_related_items_equal_a_plain_count(spark, scratch, monkeypatch, busiest):
    monkeypatch.setattr(audience, "BUSIEST", busiest)
    draw = random.Random(7)
    rows = {(f"u{u}", f"./item/{i}") for u in range(14) for i in range(40) if draw.random() < (0.8 if u < 4 else 0.08)}
    rows |= {("u1", "./item/alone"), (None, "./item/1"), ("u2", "./home"), ("u3", "./home")}
    saw = {}
    for user, url in rows:
        if user and url.startswith("./item/"):
            saw.setdefault(user, set()).add(url)
    common = Counter(pair for urls in saw.values() for pair in permutations(urls, 2))
    expected = set()
    for item in {a for a, _ in common}:
        best = sorted((-c, b) for (a, b), c in common.items() if a == item and c > 1)[:4]
        expected |= {(item, place, b, -c) for place, (c, b) in enumerate(best, 1)}
    found = audience.related_items(spark, _save(spark, [*rows, *rows], scratch), n=4).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_a_visitor_of_every_item_adds_no_pairs_of_their_own(spark, scratch):
    # Pairing all items of the first visitor would take 1.25 billion rows.
    items = 50_000
    rows = [(user, f"./item/{i:05d}") for i in range(items) for user in ("everything", f"u{i // 2}")]
    found = audience.related_items(spark, _save(spark, rows, scratch))
    assert found.count() == items and found.where("common_visitors = 2 AND place = 1").count() == items
