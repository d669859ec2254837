"""Row-level jobs: projection, rule-based emission, tokens, routing, placement,
skew reports, stream merging and the configuration lookup."""

from __future__ import annotations

from pyspark.sql import functions as F

from eddy.functions.render import render_event, render_user_url
from eddy.operators import etl
from eddy.operators.joins import config_lookup

VISITS = [("Mira", "/help?q=1", "70"), ("Odo", "/cart", "65"), ("Odo", "/pay", "90"), (None, "/cart", "95")]


def test_project_filter_and_emit(spark):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(VISITS)],
                               "seq bigint, user_name string, url string, access_time string")
    assert [r[0] for r in etl.project_events(df, "url").collect()] == ["/help?q=1", "/cart", "/pay", "/cart"]
    assert [r["seq"] for r in etl.filter_events(df, F.col("user_name") == "Odo").collect()] == [1, 2]
    rules = [(F.col("user_name") == "Mira", render_event()), (F.col("url") == "/pay", render_user_url())]
    out = [tuple(r) for r in etl.conditional_emit(df, rules, ["seq"]).collect()]
    assert out == [(0, "WebPageAccessEvent{userName='Mira', url='/help?q=1', accessTime=70}"),
                   (2, "Odo: /pay")]


def test_word_count_and_trace(spark):
    texts = ["owl fox owl", "fox   ", "hen owl fox", "owl"]  # repeated words and padding
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")
    tokens = etl.tokenize(lines, "line", ["line_id"])
    trace = etl.word_count_trace(tokens, ["line_id", "pos"], block_size=2).orderBy("line_id", "pos").collect()
    assert [(r["word"], r["n"]) for r in trace] == [
        ("owl", 1), ("fox", 1), ("owl", 2), ("fox", 2), ("hen", 1), ("owl", 3), ("fox", 3), ("owl", 4)]
    counts = {r["word"]: r["n"] for r in etl.word_count(tokens).collect()}
    assert counts == {"owl": 4, "fox": 3, "hen": 1}


def test_route_each_row_once(spark):
    df = spark.createDataFrame([(0, None), (1, 3), (2, 9)], "seq bigint, lag bigint")
    out = etl.route(df, [("bad", F.col("lag").isNull()), ("late", F.col("lag") > 5)], "main")
    assert [r["route"] for r in out.orderBy("seq").collect()] == ["bad", "main", "late"]


def test_rows_sit_in_their_named_partition(spark):
    df = spark.range(0, 200).withColumnRenamed("id", "seq")
    placed = etl.place_by_key(df, "seq", 10)
    assert placed.rdd.getNumPartitions() == 10
    wrong = placed.where(F.spark_partition_id() != F.col("partition_id")).count()
    assert wrong == 0


def test_key_distribution_matches_hash_partitioning(spark):
    rows = [("hot",)] * 50 + [(f"u{i}",) for i in range(30)] + [(None,)] * 3
    df = spark.createDataFrame(rows, "user_name string")
    report = {r["partition_id"]: (r["rows"], r["users"]) for r in etl.key_distribution(df, "user_name", 8).collect()}
    assert sum(v[0] for v in report.values()) == 83
    assert sum(v[1] for v in report.values()) == 32
    actual = (df.repartition(8, "user_name").groupBy(F.spark_partition_id().alias("p"))
                .agg(F.count(F.lit(1)).alias("n")).collect())
    assert {r["p"]: r["n"] for r in actual} == {p: v[0] for p, v in report.items()}


def test_merge_streams_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, t bigint")
    b = spark.createDataFrame([(b"y", 2), (None, 3)], "key binary, ts bigint")
    out = etl.merge_streams(a, b, [F.lit("a"), F.col("k"), F.col("t")],
                            [F.lit("b"), F.col("key").cast("string"), F.col("ts")], ["origin", "key", "ts"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", "x", 1), ("a", "x", 1), ("b", "y", 2), ("b", None, 3)], key=str)


def test_config_lookup_latest_setting_wins(spark):
    events = spark.createDataFrame([(0, "./home"), (1, "./HOME"), (2, None), (3, "./cart")], "seq bigint, url string")
    updates = spark.createDataFrame([(0, "./home", 1), (5, "./home", 7), (2, "./cart", 3), (9, "./cart", None)],
                                    "seq bigint, cfg_key string, cfg_value bigint")
    found = config_lookup(events, updates, "url")
    out = {r["seq"]: r["cfg_value"] for r in found.collect()}
    assert out == {0: 7, 1: None, 2: None, 3: None}
    plan = found._jdf.queryExecution().executedPlan().toString()  # as it ran
    assert "Broadcast" in plan


def test_an_empty_log_gives_empty_outputs(spark, scratch):
    from eddy.plans import etl as jobs
    from eddy.tables import PAGE_VIEWS_SCHEMA
    spark.createDataFrame([], PAGE_VIEWS_SCHEMA).write.parquet(f"{scratch}/page_views.parquet")
    assert jobs.route_outputs(spark, scratch).count() == jobs.click_log_ingest(spark, scratch).count() == 0


def test_late_means_more_than_five_seconds_to_the_microsecond(spark, scratch):
    import datetime as dt

    from eddy.plans import etl as jobs
    from eddy.tables import PAGE_VIEWS_SCHEMA
    utc = dt.timezone.utc
    rows = [(i, "u", "./x", "2024-03-11 00:00:00", dt.datetime(2024, 3, 11, 0, 0, 5, us, utc)) for i, us in enumerate([0, 500])]
    spark.createDataFrame(rows, PAGE_VIEWS_SCHEMA).write.parquet(f"{scratch}/page_views.parquet")
    assert {r["seq"]: r["route"] for r in jobs.route_outputs(spark, scratch).collect()} == {0: "main", 1: "late"}
