"""Change-data operators on a hand-worked change log of students and classes."""

from __future__ import annotations

import json

import pytest

from eddy.operators import cdc

S = "src.test.student_info"
C = "src.test.class_info"


def img(**kw):
    return json.dumps(dict(kw, create_time=1700000000000))


CHANGES = [
    (0, S, "r", None, img(student_id=1, class_id=10)),
    (1, C, "r", None, img(class_id=10, school_id=100)),
    (2, C, "c", None, img(class_id=20, school_id=100)),
    (3, S, "c", None, img(student_id=2, class_id=10)),
    (4, S, "u", img(student_id=1, class_id=10), img(student_id=1, class_id=20)),
    (5, S, "c", None, img(student_id=3, class_id=30)),
    (6, S, "d", img(student_id=2, class_id=10), None),
]


@pytest.fixture()
def log(spark):
    rows = [(seq, topic, op, before, after, 1000 * seq) for seq, topic, op, before, after in CHANGES]
    return spark.createDataFrame(rows, "seq bigint, topic string, op string, before string, after string, ts_ms bigint")


def test_full_join_keeps_null_keys_on_both_sides(spark):
    left = spark.createDataFrame([(1, None), (2, 5)], "student_id bigint, class_id bigint")
    right = spark.createDataFrame([(None, 7), (6, 8)], "class_id bigint, school_id bigint")
    got = sorted(map(tuple, cdc.bag_full_join(left, right, "class_id", ["student_id"], ["school_id"])
                     .select("student_id", "class_id", "school_id").collect()), key=str)
    assert got == sorted([(1, None, None), (2, 5, None), (None, None, 7), (None, 6, 8)], key=str)


def test_normalize_images(log):
    out = {r["seq"]: r for r in cdc.normalize(log).collect()}
    assert out[0]["op"] == "READ" and json.loads(out[0]["before_json"]) == {}
    assert out[6]["op"] == "DELETE" and json.loads(out[6]["after_json"]) == {}
    assert out[4]["db"] == "test" and out[4]["table_name"] == "student_info"


def test_snapshot_comes_first(log):
    feed = cdc.snapshot_and_tail(log, ["student_info", "class_info"])
    phases = [r["phase"] for r in feed.collect()]
    assert phases == ["SNAPSHOT"] * 2 + ["TAIL"] * 5
    assert sorted(r["seq"] for r in feed.collect()) == list(range(7))


def test_change_summary_counts_repeats_once(spark, log):
    twice = log.unionByName(log.where("seq = 3").selectExpr("seq + 100 AS seq", "topic", "op", "before", "after",
                                                            "ts_ms"))
    out = {(r["table_name"], r["op"]): (r["records"], r["distinct_records"]) for r in cdc.change_summary(twice).collect()}
    assert out[("student_info", "c")] == (3, 2)
    assert out[("class_info", "r")] == (1, 1)
