"""Column expressions: affix trimming, Java-style splitting, strict event time,
epoch normalisation, renderings and change images."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddy.functions.cdc import clean_image, op_word, topic_part
from eddy.functions.render import render_event, render_user_url
from eddy.functions.text import java_split_spaces, strip_affix
from eddy.functions.time import normalize_epoch_millis, parse_event_time, utc_text


def strip_model(value, affix):
    """Sequential model: remove one whole affix per end; overlapping copies give ''."""
    if value is None or not affix:
        return value
    head = value.startswith(affix)
    tail = value.endswith(affix)
    keep = len(value) - len(affix) * (head + tail)
    if keep <= 0:
        return ""
    start = len(affix) if head else 0
    return value[start:start + keep]


def java_split_model(line):
    """Java's String.split(" "): trailing empty tokens dropped; "" gives [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_strip_affix_goldens(spark):
    rows = [("ababxab",), ("abx",), ("xab",), ("ba",), ("ab",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(strip_affix("v", "ab")).collect()]
    assert got == ["abx", "x", "x", "ba", "", None]
    aaa = spark.createDataFrame([("aaa",)], "v string").select(strip_affix("v", "aa")).first()[0]
    assert aaa == ""
    unchanged = spark.createDataFrame([("/x/",)], "v string").select(strip_affix("v", ""), strip_affix("v", None))
    assert tuple(unchanged.first()) == ("/x/", "/x/")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab/x", max_size=7), min_size=1, max_size=20),
       st.sampled_from(["/", "ab", "aa", "a"]))
def test_strip_affix_matches_model(spark, values, affix):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_affix("v", affix)).collect()]
    assert got == [strip_model(v, affix) for v in values]


def test_java_split_goldens(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a\tb c",)], "v string")
    got = [r[0] for r in df.select(java_split_spaces("v")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=20))
def test_java_split_matches_model(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r[0] for r in df.select(java_split_spaces("v")).collect()]
    assert got == [java_split_model(v) for v in lines]


def test_parse_event_time_is_strict(spark):
    good = ["2024-03-11 00:00:04", "2024-02-29 23:59:59"]
    bad = ["2024-02-30 25:61:00", "0000-00-00 00:00:00", "2024-03-11T00:00:04Z", " 2024-03-11 00:00:04",
           "2024-03-11 00:00:04 ", "2024-03-11 00:00:04.123", "1710170167550", "", "   ", "N/A", None,
           "2023-02-29 00:00:00", "2024-3-11 00:00:04"]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = [r[0] for r in df.select(F.unix_millis(parse_event_time("v"))).collect()]
    assert got[:2] == [1710115204000, 1709251199000]
    assert got[2:] == [None] * len(bad)


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-11 00:00:04",)], "v string")
        assert df.select(F.unix_millis(parse_event_time("v"))).first()[0] == 1710115204000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epochs_seconds_and_millis(spark):
    df = spark.createDataFrame([(1700000000,), (1700000000000,), (999999999,), (-123456789,)], "v bigint")
    out = df.select(normalize_epoch_millis("v").alias("m")).select("m", utc_text("m").alias("t")).collect()
    assert [tuple(r) for r in out[:2]] == [(1700000000000, "2023-11-14 22:13:20")] * 2
    assert out[2][0] == 999999999
    assert out[3][0] == -123456789000


def test_renderings_print_null(spark):
    df = spark.createDataFrame([("Anna", "./start", "1000"), ("Bob", None, None)], "u string, url string, t string")
    lines = [r[0] for r in df.select(render_event("u", "url", "t")).collect()]
    assert lines == ["WebPageAccessEvent{userName='Anna', url='./start', accessTime=1000}",
                     "WebPageAccessEvent{userName='Bob', url='null', accessTime=null}"]
    assert [r[0] for r in df.select(render_user_url("u", "url")).collect()] == ["Anna: ./start", "Bob: null"]


def test_change_images(spark):
    rows = [("cdc.campus.student_info", "r", None, '{"student_id":1,"class_id":null,"name":"Zoë"}'),
            ("cdc.campus.student_info", "d", '{"student_id":2,"create_time":1.5}', None)]
    df = spark.createDataFrame(rows, "topic string, op string, before string, after string")
    out = df.select(topic_part("topic", 1), topic_part("topic", 2), op_word("op"),
                    clean_image("before"), clean_image("after")).collect()
    assert out[0][:3] == ("campus", "student_info", "READ")
    assert json.loads(out[0][3]) == {}
    assert json.loads(out[0][4]) == {"student_id": 1, "name": "Zoë"}
    assert out[1][2] == "DELETE"
    assert json.loads(out[1][3]) == {"student_id": 2, "create_time": 1.5}
    assert json.loads(out[1][4]) == {}


def test_only_trailing_spaces_are_dropped_before_a_split(spark):
    lines = {"foo \u2028": ["foo", "\u2028"], "a \r": ["a", "\r"], "a \x85": ["a", "\x85"], "a  b  ": ["a", "", "b"]}
    df = spark.createDataFrame([(x,) for x in lines], "v string").select("v", java_split_spaces("v").alias("t"))
    assert {r["v"]: r["t"] for r in df.collect()} == lines
