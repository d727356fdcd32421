"""Operators on vectors, links and page captures, against plain versions on small rows made up here."""

import time
from datetime import datetime

import numpy as np

from tejado.llm import neighbours
from tejado.llm.common import stored
from tejado.llm.components import connected_components
from tejado.llm.neighbours import nearest_neighbours
from tejado.llm.url_filters import judge_captures


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 150)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 1 for i in range(2, 61)} | {k: 100 for k in range(101, 140)} | {200: 150}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)).astype("float32")
    vectors[100:400] = vectors[0]  # one vector fills half of the table
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(table, lambda key: key % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    wide = vectors.astype(float)
    lengths = np.sqrt((wide ** 2).sum(1))
    hits = 0
    for query in range(0, 600, 50):
        cosine = (wide * wide[query]).sum(1) / lengths / lengths[query]
        cosine[query] = -2
        best = np.lexsort((np.arange(600), -cosine.round(12)))[:5]
        assert len(got[query]) == 5 and all(abs(cosine[i] - s) < 1e-9 for i, s in got[query])
        hits += len({i for i, _ in got[query]} & set(best.tolist()))
    assert hits >= 0.9 * 60 and set(got) == set(range(0, 600, 50))


def test_captures_meet_the_entries_of_their_time(spark):
    def at(month, day=1):
        return datetime(2024, month, day)

    entries = spark.createDataFrame(
        [("bad.org", "spam", True, at(2)), ("bad.org", "spam", False, at(5)), ("bad.org", "malware", True, at(7)),
         ("x.bad.org", "adult", True, at(3)), (None, "spam", True, at(1)), ("ok.net", None, False, at(1))],
        "host string, category string, listed boolean, changed_at timestamp")
    captures = spark.createDataFrame(
        [(1, "http://bad.org/a", at(1)), (2, "http://www.BAD.org:80/a", at(2)), (3, "https://u@bad.org", at(5)),
         (4, "http://bad.org", at(12)), (5, "http://y.x.bad.org/", at(4)), (6, "http://notbad.org/", at(3)),
         (7, None, at(3)), (8, "http://bad.org", None), (9, "nonsense", at(3)), (2, "http://www.BAD.org:80/a", at(2))],
        "page_id long, url string, fetched_at timestamp")
    rows = judge_captures(captures, entries).collect()
    got = {r.id: (r.blocked, r.matched_host, r.category) for r in rows}
    no = (False, None, None)
    assert len(rows) == 10
    assert got == {1: no, 2: (True, "bad.org", "spam"), 3: no, 4: (True, "bad.org", "malware"),
                   5: (True, "x.bad.org", "adult"), 6: no, 7: no, 8: no, 9: no}
    assert judge_captures(captures.limit(0), entries).count() == 0


def test_lists_of_other_categories_leave_an_entry_active(spark):
    entries = spark.createDataFrame(
        [("bad.org", "spam", True, datetime(2024, 1, 1)), ("bad.org", "malware", True, datetime(2024, 3, 1)),
         ("bad.org", "malware", False, datetime(2024, 5, 1))],
        "host string, category string, listed boolean, changed_at timestamp")
    captures = spark.createDataFrame([(m, "http://bad.org/", datetime(2024, m, 2)) for m in (2, 4, 6)],
                                     "page_id long, url string, fetched_at timestamp")
    got = {r.id: r.category for r in judge_captures(captures, entries).collect()}
    assert got == {2: "spam", 4: "malware", 6: "spam"}


def test_neighbours_found_over_many_regions_are_those_of_one(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(900, 6))
    vectors[500:520] = vectors[100] * np.arange(1, 21)[:, None]  # one direction in many lengths
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")

    def found():
        rows = nearest_neighbours(table, lambda key: key % 50 == 0).collect()
        return sorted((r.query_id, r["rank"], r.id, r.score) for r in rows)

    whole = found()
    monkeypatch.setattr(neighbours, "REGION_ROWS", 40)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    assert found() == whole and len(whole) == 90


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle")}

    before = shuffle_files()
    table = stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "test")
    deadline = time.monotonic() + 10  # files are deleted in the background
    while shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert table.count() == 7
