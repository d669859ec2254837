"""Packing, mixing, archives, token counts, toxicity and vector search on small rows that the tests build."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from corpusdata import text
from pyspark.sql import functions as F

from eddy.llm import neighbours, queries, topk, warc
from eddy.llm.mixing import mix_sources, poisson_cdf
from eddy.llm.packing import best_bounds, pack, word_count
from eddy.llm.tokens import TokenTree, edited, encoding, n_tokens, read_ranks, token_tree
from eddy.llm.toxicity import _sample, fit_toxicity, toxicity

DOCS = "doc_id long, text string, source string"


def test_bucket_bounds_are_optimal():
    draw = np.random.default_rng(3)
    for _ in range(5):
        lengths = np.sort(draw.choice(200, 9, replace=False)) + 1
        counts = draw.integers(1, 50, 9)
        padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
        best = min(padded((*some, lengths[-1])) for some in combinations(lengths[:-1], 2))
        assert padded(best_bounds(lengths, counts, 3)) == best


def test_packing_places_every_row_once(spark):
    rows = [(i % 90, text(i, i % 40), None) for i in range(300)] + [(None, None, None), (1, "", "x"), (2, text(5, 5000), "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = pack(docs, word_count("text"), token_budget=200, buckets=4).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((r[0], r[1]) for r in rows)
    batches = defaultdict(list)
    for r in found:
        assert r["n_tokens"] == len((r["text"] or "").split()) <= r["padded_length"]
        batches[r["padded_length"], r["batch"]].append(r["slot"])
    for (length, batch), slots in batches.items():
        fits = max(1, 200 // length)
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= fits
        assert len(slots) == fits or (length, batch + 1) not in batches
    assert pack(docs.where("doc_id = -1"), word_count("text")).count() == 0


def test_poisson_steps_and_mixed_shares(spark):
    steps = poisson_cdf(2.5)
    assert steps[3] == pytest.approx(sum(math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(4)))
    assert poisson_cdf(0.0) == []
    rows = [(i, text(i, 20), "big" if i % 4 else random.Random(i).choice(["a", "b", None])) for i in range(6000)] + [(7, None, "a")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, {"big": 0.3, "absent": 0.2}, epochs=2.0)
    sizes = Counter()
    for r in mixed.select("source", F.length("text").alias("n")).collect():
        sizes["big" if r["source"] == "big" else "rest"] += r["n"] or 0
    assert sizes["big"] / sum(sizes.values()) == pytest.approx(0.3 / 0.8, abs=0.03)
    assert sum(sizes.values()) == pytest.approx(2 * sum(len(r[1] or "") for r in rows), rel=0.05)
    assert mixed.select("doc_id", "copy").exceptAll(mix_sources(docs.repartition(3), {"big": 0.3, "absent": 0.2}, 2.0)
                                                    .select("doc_id", "copy")).count() == 0
    assert mix_sources(docs.where("doc_id = -1"), {"big": 0.3}).count() == 0


def test_every_known_source_reaches_its_share(spark, scratch):
    rows = [(20 * i + k, text(i, 20), f"src{k}" if k < 20 else "new") for k in range(21) for i in range(100 + 60 * k)]
    rows = [(n, *row[1:]) for n, row in enumerate(rows)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    sizes = {r["source"]: r["n"] for r in queries.mixed_documents(spark, scratch).groupBy("source").agg(
        F.sum(F.length("text")).alias("n")).collect()}
    shares = {name: n / sum(sizes.values()) for name, n in sizes.items()}
    assert shares == pytest.approx({"src0": 0.25} | {f"src{i}": 0.0375 for i in range(1, 20)} | {"new": 0.0375}, abs=0.012)


@pytest.mark.parametrize("compression, reach", [("gzip", 64 << 20), ("none", 64 << 20), ("none", 20_000)])
def test_archives_round_trip_with_records_inside_payloads(spark, scratch, monkeypatch, compression, reach):
    monkeypatch.setattr(warc, "REACH_BYTES", reach)
    record = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = {1: "x" * 150, 2: "x" * 150, 3: None, 4: "short", 5: "short", 6: f"a {record}{record} b", 7: record,
                8: "\r\n\r\n" + warc.MAGIC, 9: "é" * 60 + warc.MAGIC, 10: "é" * 60 + warc.MAGIC}
    payloads |= {i: f"page {i} " * 90 + (record if i % 5 == 0 else "") for i in range(11, 200)}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i} b\n", p, "clash") for i, p in payloads.items()],
                                  "page_id long, url string, html string, id string")
    warc.write_warc(pages.repartition(2), f"{scratch}/archive", compression=compression)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        found = {r["record_id"]: r for r in warc.read_warc(spark, f"{scratch}/archive").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    revisits = {2: 1, 10: 9}
    assert set(found) == {f"<urn:page:{i}>" for i in payloads}
    for i, payload in payloads.items():
        r = found[f"<urn:page:{i}>"]
        if i in revisits:
            assert (r["type"], r["refers_to"], r["payload"]) == ("revisit", f"<urn:page:{revisits[i]}>", b"")
        else:
            assert (r["type"], r["payload"].decode()) == ("response", payload or "")


def test_payloads_longer_than_a_region_keep_their_bytes(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "REACH_BYTES", 1000)
    long = "".join(f"{i} {warc.MAGIC}" + "x" * 300 for i in range(30))
    pages = spark.createDataFrame([(1, "a", "first"), (2, "b", long), (3, "c", "between"), (4, "d", long + "end")],
                                  "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), f"{scratch}/archive", compression="none")
    found = {r["record_id"]: r["payload"].decode() for r in warc.read_warc(spark, f"{scratch}/archive").collect()}
    assert found == {f"<urn:page:{r['page_id']}>": r["html"] for r in pages.collect()}


def test_pages_with_one_id_keep_their_own_payloads(spark, scratch):
    rows = [(1, "a", "x" * 200), (1, "a", "z" * 150), (2, "b", "x" * 200), (2, "b", "y" * 300), (3, "c", "z" * 150)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = queries.archived_pages(spark, scratch).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"]) for r in found) == [
        (1, 150, "response"), (1, 200, "response"), (2, 200, "revisit"), (2, 300, "response"), (3, 150, "revisit")]


def test_edited_counts_equal_counts_of_the_edited_text(spark):
    ranks, draw = read_ranks(), random.Random(4)
    count = lambda t: len(encoding(ranks).encode_ordinary(t))
    for own in ("", " ", "a", text(1, 700), "x" * 900 + " " + "\n" * 50 + text(2, 300)):
        tree = TokenTree.of(own, count)
        for _ in range(60):
            start = draw.randrange(-1, len(own) + 2)
            new = "".join(draw.choice([" ", "\n", "a", "'s", "  ", "é!", " word "]) for _ in range(draw.randrange(4)))
            own, _ = tree.edit(own, start, start + draw.choice([0, 1, 9, 500]), new, count)
            assert (tree.tokens[1], tree.chars[1]) == (count(own), len(own))
    rows = [(1, text(1, 2000), [(5, 9, "new"), (0, 0, None)]), (2, None, None), (3, "", [(3, 9, "abc")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>")
    found = (docs.withColumn("tree", token_tree("text", ranks)).withColumn("after", edited("text", "tree", "edits", ranks))
             .select("doc_id", "after.text", "after.encoded", n_tokens(F.col("after.tree")).alias("n")).orderBy("doc_id").collect())
    assert [r["n"] for r in found] == [count(r["text"]) for r in found]
    assert found[0]["encoded"] < 2000 and found[2]["text"] == "abc"


def test_toxicity_on_unseen_texts(spark):
    insults = ["grobnak", "Grobnaker", "grobnakish", "ugrobnak"]  # made up for the test
    rows = [(i, text(i, 60) + (f" {insults[i % 4]} " + text(i + 9, 9) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 0), (902, "x", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 300 or doc_id >= 900"))
    found = docs.where("doc_id >= 300").select("toxic", "text", toxicity("text", model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in found)
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in found if r["text"] and r["toxic"] is not None)
    assert fit_toxicity(docs.where("toxic = 0")) is None


def test_an_edit_after_a_long_insertion_encodes_little():
    count = lambda t: len(t.split())
    own = text(1, 300)
    tree = TokenTree.of(own, count)
    own, encoded = tree.edit(own, 700, 700, " " + text(2, 20_000) + " ", count)
    assert encoded > 100_000
    for at in (0, 650, 50_000, len(own) - 3):
        own, encoded = tree.edit(own, at, at + 1, "x", count)
        assert encoded < 2_000 and tree.chars[1] == len(own) and tree.tokens[1] == count(own)


def test_training_texts_are_the_same_for_any_partitioning(spark):
    rows = [(text(i % 40, 5), i % 2) for i in range(300)] + [("copy", 1)] * 200
    docs = spark.createDataFrame(rows, "text string, toxic long")
    expected = sorted(map(tuple, docs.orderBy(F.xxhash64("text"), "toxic").limit(250).collect()))
    for parts in (1, 7):
        assert sorted(map(tuple, _sample(docs.repartition(parts), 250).collect())) == expected
    assert _sample(docs.limit(0), 5).isEmpty()


ODD = [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (1003, [0.0] * 8), (1004, []), (1005, [1.0, 2.0]),
       (1006, [float("inf")] * 8)]


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_ROWS", 100)
    monkeypatch.setattr(topk, "QUERY_ROWS", 10)
    x = np.random.default_rng(1).normal(size=(500, 8)).round(1)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in topk.top_k(vectors, vectors.where("vec_id % 25 = 0"), k=7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.vstack([np.floor(1024 * x), np.zeros((1, 8))]).astype(int)  # the zero vector takes part
    ids = np.array([*range(500), 1003])
    for q in range(0, 500, 25):
        scores = whole @ whole[q]
        assert found[q] == [(ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if i != q][:7]
    assert set(found) == set(range(0, 500, 25))
    assert topk.top_k(vectors.where("vec_id < 0"), vectors).count() == 0


def test_top_k_finds_vectors_of_every_block_when_blocks_lie_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_ROWS", 20)
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(200)], "vec_id long, embedding array<float>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        found = topk.top_k(vectors, vectors.where("vec_id = 100"), k=50).orderBy("rank").collect()
    finally:
        spark.conf.set(coalesce, before)
    assert [r.vec_id for r in found] == list(range(199, 149, -1))


def test_scores_beyond_the_range_of_doubles_stay_exact():
    queries, vectors = np.array([[1 << 32, 1]]), np.array([[1 << 30, 0], [1 << 30, 1]])
    found = topk.block_top(queries, np.array([0]), vectors, np.array([1, 2]), 2)
    assert found[1].tolist() == [2, 1] and found[2].tolist() == [(1 << 62) + 1, 1 << 62]


def test_vector_links_have_high_recall_and_no_false_pair(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    draw = np.random.default_rng(2)
    x = draw.normal(size=(600, 8))
    x[300:420] = x[5] + 0.1 * draw.normal(size=(120, 8))
    x[420:460] = x[6]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + ODD, "vec_id long, embedding array<double>")
    result = neighbours.near_duplicates(vectors)
    found = {r["vec_id"]: r for r in result.collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    links = np.array([found[i]["n_links"] for i in range(600)])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    assert neighbours.recall(vectors, result, queries=1000) == pytest.approx(links.sum() / true.sum())
    assert neighbours.recall(vectors.where("vec_id < 0"), result) == 1.0
    assert {found[i]["component_id"] for i in range(420, 460)} == {found[6]["component_id"]}
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in ODD)
    assert neighbours.near_duplicates(vectors.where("vec_id < 0")).count() == 0


def true_links(x):
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    return (unit @ unit.T >= 0.95).sum(axis=1) - 1


def test_links_across_places_have_a_second_place():
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(300, 6)), 4, axis=0)
    x += rng.normal(scale=0.1, size=x.shape)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    first, second = neighbours.nearest_places(x, x[rng.choice(len(x), 40, replace=False)], 0.95)
    a, b = np.nonzero(x @ x.T >= 0.95)
    across = first[a] != first[b]
    assert across.any() and (second[a[across]] >= 0).all()
    assert (second < 0).any() and (first != second).all()


def test_shards_that_do_not_split_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(5)
    x = np.eye(8)[0] + draw.normal(size=(400, 8)) * np.where(np.arange(400) % 40, 0.01, 0.2)[:, None]  # copies of uneven noise
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist(), 8, 1) for i, v in enumerate(unit)], "id long, v array<double>, dim int, copies long")
    whole = vectors.withColumn("shard", F.lit(8).cast("long")).withColumn("blocks", F.lit(8).cast("long")).withColumn(
        "homes", F.array("shard"))
    found = neighbours.block_links(whole, 0.95).groupBy("id").agg(F.sum("others").alias("n")).collect()
    assert {r["id"]: r["n"] for r in found} == {i: n for i, n in enumerate(true_links(x)) if n}
    sizes = neighbours.shards(vectors, 0.95).groupBy("shard", "blocks").count().collect()
    assert all(r["blocks"] >= r["count"] / 50 if r["count"] > 60 else r["blocks"] == 0 for r in sizes)


def test_groups_larger_than_a_shard_keep_their_links(spark, scratch, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 60)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    draw = np.random.default_rng(6)
    x = draw.normal(size=(900, 16))
    x[:300] = x[0] + 0.12 * draw.normal(size=(300, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    true = true_links(x)
    links = lambda found: [r["n_links"] for r in found.orderBy("vec_id").collect()]
    assert sum(links(neighbours.near_duplicates(vectors))) >= 0.99 * true.sum()
    vectors.write.parquet(f"{scratch}/embeddings.parquet")
    monkeypatch.setattr(queries, "recall", lambda *_, **__: 0.5)
    assert links(queries.similar_vectors(spark, scratch)) == true.tolist()
