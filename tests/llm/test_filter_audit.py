"""Filter interactions against SQL and against running the filters one after another."""

from __future__ import annotations

from itertools import permutations

import duckdb

from corpusdata import text
from eddy.llm.filter_audit import AUDIT_SQL, audit, interactions

DOCS = "doc_id long, text string, lang string, part int, quality string"


def test_every_order_counts_as_if_it_ran(spark):
    rows = [("x" if i % 3 else None, i % 2 == 0, None if i % 5 == 0 else i % 4 == 0, i % 7 < 3, i % 3 == 1) for i in range(200)]
    got = interactions(spark.createDataFrame(rows, "lang string, p boolean, q boolean, r boolean, lost boolean").repartition(5),
                       ["p", "q", "r"], ["lost"], "lang")
    expected = []
    for part in ("", "x"):
        own = [(dict(zip("pqr", r[1:4])), r[4]) for r in rows if (r[0] or "") == part]
        removed_in_all = dict.fromkeys("pqr", 0)
        steps = []
        for order in permutations("pqr"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                removed_in_all[name] += len(gone)
                alone = sum(bool(f[name]) and sum(map(bool, f.values())) == 1 for f, _ in own)
                steps.append((name, part, "".join(order), step, len(left), len(gone),
                              sum(bool(f[name]) for f, _ in own) - len(gone), alone, sum(lost for _, lost in gone)))
        expected += [(*s[1:8], removed_in_all[s[0]], s[8]) for s in steps]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_documents_match_sql(spark, tmp_path):
    # Texts made up for the test: short, repetitive, in capitals, with symbols, repeated, odd and long.
    texts = [None, "", " \t\n", "word", text(1, 150), text(1, 150), text(2, 90), "A B " * 80, text(3, 120).upper(), text(4, 120) + " #",
             " ".join(f"w{i}" for i in range(5000)), "é" * 30 + " ÉÀ", "\x0bw\x0c" * 101, " ".join(f"v{i % 80}" for i in range(100))]
    rows = [(i, t, [None, "en", "fr"][i % 3], i, "clash") for i, t in enumerate(texts + texts[:9])] + [(3, "word", "en", 0, None), (None, "word", "en", 0, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2, None if i == 4 else i % 3 % 2) for i in range(0, 20)] + [(6, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for name, df in (("documents", docs), ("labels", labels)):
        df.write.parquet(f"{tmp_path}/{name}")
    got = audit(docs, labels)
    with duckdb.connect() as con:
        for name in ("documents", "labels"):
            con.execute(f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}/*.parquet'")
        expected = con.execute(AUDIT_SQL)
        assert [c[0] for c in expected.description] == got.columns
        assert sorted(map(tuple, got.collect())) == sorted(expected.fetchall())


def test_no_documents_give_no_rows(spark):
    assert audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
