"""Bus frames: de-duplication and decoding of rendered click events."""

from __future__ import annotations

from eddy.sources import bus

GOOD = "WebPageAccessEvent{userName='u1', url='./home', accessTime=2024-03-11 00:00:01}"


def test_decode_and_quarantine(spark):
    # Made-up frames for the test: valid, null fields, truncated, JSON, empty, tombstone, invalid UTF-8.
    values = [GOOD.encode(), "WebPageAccessEvent{userName='null', url='null', accessTime=null}".encode(),
              GOOD[:-5].encode(), b'{"userName": "u1"}', b"", None, b"\xff\xfe" + GOOD.encode(),
              "WebPageAccessEvent{userName='Zoë', url='./a?q=1}', accessTime=x}".encode()]
    rows = [("t", 0, i, None, v, None) for i, v in enumerate(values)] + [("t", 0, 0, None, values[0], None)]
    frames = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, "
                                         "timestamp timestamp")
    decoded = bus.decode_frames(bus.dedupe_frames(frames))
    parsed = {r["offset"]: (r["user_name"], r["url"], r["access_time"]) for r in bus.parsed_events(decoded).collect()}
    assert parsed == {0: ("u1", "./home", "2024-03-11 00:00:01"), 1: (None, None, None),
                      7: ("Zoë", "./a?q=1}", "x")}
    assert sorted(r["offset"] for r in bus.rejected_frames(decoded).collect()) == [2, 3, 4, 5, 6]


def test_a_value_with_a_trailing_newline_is_rejected(spark):
    good = "WebPageAccessEvent{userName='u', url='./a', accessTime=t}"
    rows = [("web", 0, i, None, v.encode(), None) for i, v in enumerate([good, good + "\n"])]
    frames = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, "
                                         "timestamp timestamp")
    assert [r["offset"] for r in bus.rejected_frames(bus.decode_frames(frames)).collect()] == [1]
