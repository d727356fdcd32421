"""Streams fed in two arrivals, restarted from the checkpoint, equal the batch results."""

import pandas as pd
from pyspark.sql import functions as F

from tejado.functions.sentiment import topics
from tejado.operators import loads, operations
from tejado.schemas import LISTING_COLUMNS
from tejado.sources.keyed_tables import KeyedTable
from tejado.streaming import jobs


def _split(spark, src, dest, parts):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.filter(F.abs(F.xxhash64("id")) % parts == i).coalesce(1).write.parquet(f"{dest}/part={i}")


def _arrive(spark, staged, folder, parts):
    for i in parts:
        spark.read.parquet(f"{staged}/part={i}").write.mode("append").parquet(folder)


def test_topic_stream_restart_equals_batch(spark, sf001, tmp_path):
    staged, incoming, out = str(tmp_path / "staged"), str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, f"{sf001}/community_content.parquet", staged, 4)
    ck = str(tmp_path / "ck")
    _arrive(spark, staged, incoming, [0, 1])
    jobs.topic_mentions_stream(spark, incoming, out, ck, max_files=1)
    _arrive(spark, staged, incoming, [2, 3])
    got = jobs.topic_mentions_stream(spark, incoming, out, ck, max_files=1)
    # A third run with nothing new changes nothing.
    again = jobs.topic_mentions_stream(spark, incoming, out, ck, max_files=1)
    posts = spark.read.parquet(f"{sf001}/community_content.parquet").filter(F.col("published_at").isNotNull())
    expected = (posts.select(F.to_date("published_at").alias("date"), F.explode(topics(F.col("extracted_keywords"))).alias("topic"))
                .groupBy("date", "topic").count())
    exp = sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, got.collect())) == exp
    assert sorted(map(tuple, again.collect())) == exp


def test_alert_stream_restart_equals_batch(spark, sf001, tmp_path):
    staged, incoming, out = str(tmp_path / "staged"), str(tmp_path / "in"), str(tmp_path / "out")
    _split(spark, f"{sf001}/listings.parquet", staged, 3)
    wl = spark.read.parquet(f"{sf001}/watch_lists.parquet")
    stored = spark.read.parquet(f"{sf001}/monitoring_alerts.parquet")
    ck = str(tmp_path / "ck")
    _arrive(spark, staged, incoming, [0])
    jobs.incremental_alerts(spark, incoming, wl, stored, out, ck, max_files=1)
    _arrive(spark, staged, incoming, [1, 2])
    got = jobs.incremental_alerts(spark, incoming, wl, stored, out, ck, max_files=1)
    expected = operations.new_alerts(wl, spark.read.parquet(f"{sf001}/listings.parquet"), stored)
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)


def test_ingest_stream_restart(spark, sf001, tmp_path):
    staged, incoming, out = str(tmp_path / "staged"), str(tmp_path / "in"), str(tmp_path / "out")
    recs = spark.read.parquet(f"{sf001}/feed_records.parquet")
    drops = sorted(r.drop_id for r in recs.select("drop_id").distinct().collect())
    half = drops[: len(drops) // 2]
    recs.filter(F.col("drop_id").isin(half)).write.parquet(f"{staged}/a")
    recs.filter(~F.col("drop_id").isin(half)).write.parquet(f"{staged}/b")
    sources = spark.read.parquet(f"{sf001}/feed_sources.parquet")
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    posts = spark.read.parquet(f"{sf001}/community_content.parquet")
    ck = str(tmp_path / "ck")
    spark.read.parquet(f"{staged}/a").write.parquet(incoming)
    first = jobs.incremental_ingest(spark, incoming, sources, listings, posts, out, ck)
    n1 = first["listings"].count()
    spark.read.parquet(f"{staged}/b").write.mode("append").parquet(incoming)
    second = jobs.incremental_ingest(spark, incoming, sources, listings, posts, out, ck)
    l2 = second["listings"]
    assert l2.count() >= n1
    assert l2.select("source_name", "listing_id").distinct().count() == l2.count()
    ids = l2.select("id").distinct().count()
    assert ids == l2.count()
    # Stored listings keep their ids.
    kept = l2.join(listings.select("id", "source_name", "listing_id"), ["id", "source_name", "listing_id"]).count()
    assert kept == listings.count()


def test_half_written_batch_is_done_again(spark, sf0001, tmp_path):
    out, posts = str(tmp_path / "out"), f"{sf0001}/community_content.parquet"
    expected = sorted(map(tuple, jobs.topic_mentions_stream(spark, posts, str(tmp_path / "whole"), str(tmp_path / "a")).collect()))
    # What a run leaves that stopped while writing its first batch: files, but no mark of success.
    (tmp_path / "out" / "topic_mentions" / "batch-0-stopped" / "_temporary").mkdir(parents=True)
    got = jobs.topic_mentions_stream(spark, posts, out, str(tmp_path / "b"))
    assert expected and sorted(map(tuple, got.collect())) == expected


def test_merge_rewrites_only_touched_buckets(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/listings.parquet").select(*LISTING_COLUMNS)
    table = KeyedTable(f"{tmp_path}/listings", tuple(loads.LISTING_KEY), 8)
    table.create(stored)
    before = table.bucket_paths(spark)
    old = stored.orderBy("id").limit(1)
    order = F.lit(1).alias("seq")
    # One stored listing with a new price, and one that is new.
    batch = old.withColumn("price", F.lit(5).cast("decimal(18,2)")).unionByName(
        old.withColumn("listing_id", F.lit("made up"))).select("*", order)
    for _ in range(2):  # the second time, the version is there and nothing happens
        table.merge(batch, 1, stored.schema, lambda rows, all_rows: loads.listing_upsert(rows, batch, ["seq"], all_rows))
    after = table.bucket_paths(spark)
    assert 1 <= sum(after[b] != path for b, path in before.items()) <= 2
    got = table.read(spark, stored.schema)
    whole = loads.listing_upsert(stored, batch, ["seq"])
    assert sorted(map(str, got.drop("id").collect())) == sorted(map(str, whole.drop("id").collect()))
    new_id = got.filter("listing_id = 'made up'").first().id
    assert new_id > stored.agg(F.max("id")).first()[0] and got.select("id").distinct().count() == stored.count() + 1
