"""Keyword alerts, upserts, duplicate clusters and ordering helpers against plain-Python versions."""

import re
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tejado.operators import insights, operations, ordering
from tejado.plans import analytics_jobs, ingest_jobs, insight_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _like_regex(keyword):
    out, i, k = [], 0, f"%{keyword}%".lower()
    while i < len(k):
        ch = k[i]
        if ch == "\\" and i + 1 < len(k):
            out.append(re.escape(k[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("^" + "".join(out) + "$", re.S)


def _keywords(tables_dir):
    wl = pd.read_parquet(f"{tables_dir}/watch_lists.parquet")
    pairs = set()
    for r in wl.itertuples():
        for item in r.entered_text.split(","):
            item = item.strip()
            if item:
                pairs.add((r.list_id, item))
    return pairs


def test_keyword_matches(spark, tables_dir):
    listings = pd.read_parquet(f"{tables_dir}/listings.parquet")
    expected = set()
    kws = [(lid, kw, _like_regex(kw)) for lid, kw in _keywords(tables_dir)]
    for r in listings.itertuples():
        text = f"{r.title or ''} {r.description or ''}".lower()
        for lid, kw, rx in kws:
            if rx.match(text):
                expected.add((lid, kw, r.id, r.source_name))
    got = {tuple(x) for x in analytics_jobs.keyword_matches_job(spark, tables_dir).collect()}
    assert got == expected


def test_new_alerts_rerun_adds_nothing(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    wl = spark.read.parquet(f"{sf001}/watch_lists.parquet")
    alerts = spark.read.parquet(f"{sf001}/monitoring_alerts.parquet")
    from tejado.operators import operations

    new = operations.new_alerts(wl, listings, alerts)
    assert new.count() > 0
    grown = alerts.select("keyword", "property_id", "source_name", "status", "notes").unionByName(new)
    assert operations.new_alerts(wl, listings, grown).count() == 0


def _typed_batches(spark, tables_dir):
    return [r.asDict() for r in ingest_jobs.type_listings_job(spark, tables_dir).collect()]


def test_listing_load_applies_rows_in_order(spark, tables_dir):
    stored = {(r["source_name"], r["listing_id"]): r for r in
              (x.asDict() for x in spark.read.parquet(f"{tables_dir}/listings.parquet").collect())}
    expected = {k: dict(v) for k, v in stored.items()}
    for row in sorted(_typed_batches(spark, tables_dir), key=lambda r: (r["batch_id"], r["row_seq"])):
        key = (row["source_name"], row["listing_id"])
        values = {k: v for k, v in row.items() if k not in ("row_seq", "batch_id")}
        if key in expected:
            keep = {"id": expected[key]["id"], "created_at": expected[key]["created_at"]}
            expected[key].update(values)
            expected[key].update(keep)
        else:
            expected[key] = dict(values, id=None)
    got = {(r.source_name, r.listing_id): r.asDict() for r in ingest_jobs.listing_load_job(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    ids = [r["id"] for r in got.values()]
    assert len(ids) == len(set(ids))
    for key, row in expected.items():
        g = got[key]
        if row["id"] is not None:
            assert g["id"] == row["id"]
        assert {k: v for k, v in g.items() if k != "id"} == {k: v for k, v in row.items() if k != "id"}


def test_listing_load_rerun_is_a_no_op(spark, sf001, tmp_path):
    from tejado.operators import loads
    from tejado.plans.common import DEFAULT_AS_OF

    stored = spark.read.parquet(f"{sf001}/listings.parquet")
    batch = spark.read.parquet(f"{sf001}/listing_batches.parquet")
    once = loads.listing_load(stored, batch, DEFAULT_AS_OF)
    once.write.parquet(str(tmp_path / "once"))
    once = spark.read.parquet(str(tmp_path / "once"))
    twice = loads.listing_load(once, batch, DEFAULT_AS_OF)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_cross_source_duplicates(spark, tables_dir):
    df = pd.read_parquet(f"{tables_dir}/listings.parquet")
    norm = lambda s: re.sub(r"\s+", " ", (s or "").strip().lower())
    rows = [r for r in df.itertuples() if (r.address or "").strip() and r.price is not None and r.price > 0]
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for r in rows:
        groups.setdefault((norm(r.address), norm(r.municipality), norm(r.state)), []).append(r)
    for members in groups.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                if abs(a.price - b.price) * 100 <= max(a.price, b.price):
                    parent[find(a.id)] = find(b.id)
    comps = {}
    for r in rows:
        comps.setdefault(find(r.id), []).append(r)
    expected = {}
    for members in comps.values():
        if len(members) >= 2:
            cid = min(m.id for m in members)
            for m in members:
                expected[m.id] = (cid, len(members), len({x.source_name for x in members}))
    got = {r.id: (r.cluster_id, r.cluster_size, r.sources) for r in insight_jobs.cross_source_duplicates_job(spark, tables_dir).collect()}
    assert got == expected


def test_ordering_helpers(spark):
    # Made-up rows with a hot group holding most of them.
    rows = [(i, "hot" if i % 4 else f"g{i % 7}", (i * 37) % 101) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(5)
    pos = {r.id: r.position for r in ordering.global_position(df, [F.asc("v"), F.asc("id")]).collect()}
    assert [i for i, _ in sorted(pos.items(), key=lambda x: x[1])] == [r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]))]
    ranks = {r.id: r.rank for r in ordering.rank_within(df, ["g"], [F.desc("v"), F.asc("id")]).collect()}
    for g in {r[1] for r in rows}:
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))
        assert [ranks[m[0]] for m in members] == list(range(1, len(members) + 1))
    sums = {r.id: r.s for r in ordering.prefix_sum(df, "id", "v", "s").collect()}
    running = 0
    for i, _, v in sorted(rows):
        running += v
        assert sums[i] == running
    med = {r.g: r.median for r in ordering.exact_median(df, ["g"], "v", "id").collect()}
    for g in med:
        vals = pd.Series([r[2] for r in rows if r[1] == g])
        assert med[g] == pytest.approx(vals.median())


def test_keyword_ending_in_a_backslash_needs_a_per_cent_sign(spark):
    lists = spark.createDataFrame([(1, "abc\\")], "list_id long, entered_text string")
    rows = [(1, "s", "x", "zabc%"), (2, "s", "x", "abc\\"), (3, "s", "x", "abc% off")]
    listings = spark.createDataFrame(rows, "id long, source_name string, title string, description string")
    assert [r.property_id for r in operations.keyword_matches(lists, listings).collect()] == [1]


@pytest.mark.parametrize("merge", ["true", "false"])
def test_positions_are_exact_over_many_partitions(spark, merge):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    try:
        n = 400_000
        df = spark.range(0, n, 1, 40).select("id", (F.col("id") % 7).alias("g"), F.xxhash64("id").alias("v"),
                                             F.repeat(F.lit("wide"), 30).alias("text"))
        got = ordering.global_position(df, [F.asc("v"), F.asc("id")])
        assert tuple(got.agg(F.count("id"), F.count_distinct("position"), F.min("position"), F.max("position")).first()) == (n, n, 1, n)
        ranks = ordering.rank_within(df, ["g"], [F.asc("v"), F.asc("id")]).groupBy("g").agg(
            F.count("id").alias("n"), F.count_distinct("rank").alias("d"), F.max("rank").alias("m"))
        assert ranks.filter("n = d and n = m").count() == 7
        sums = ordering.prefix_sum(df.withColumn("one", F.lit(1)), "id", "one", "s")
        assert sums.filter("s <> id + 1").count() == 0 and sums.count() == n
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
