"""Source deliveries and alert digests against plain readings of small tables made up for the tests."""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from tejado.operators import operations, quality
from tejado.plans import analytics_jobs, ingest_jobs

DAY = datetime(2026, 3, 1)


def test_digest_suppresses_repeats_for_a_day_after_each_alert(spark):
    hours = [(1, 7, 0), (2, 8, 20), (3, 7, 40), (4, 7, 40), (5, 7, 63), (6, 7, 64)]  # hit, search, hours after the first
    rows = [(i, s, 1, "PRICE_DROP", "P", "a", DAY + timedelta(hours=h)) for i, s, h in hours]
    rows.append((9, 7, 1, "PRICE_DROP", "P", "A", DAY + timedelta(hours=1)))  # another listing
    hits = spark.createDataFrame(rows[::-1], "hit_id long, search_id long, user_id long, rule_type string, source_name string, "
                                             "listing_id string, raised_at timestamp_ntz")
    got = {(r.search_id, r.digest_date.day): (r.alerts, r.suppressed, r.alert_hits)
           for r in operations.alert_digest(operations.marked_hits(hits)).collect()}
    assert got == {(7, 1): (2, 0, [1, 9]), (8, 1): (0, 1, []), (7, 2): (1, 1, [3]), (7, 3): (1, 1, [6])}


def test_digest_equals_a_plain_reading(spark, sf001):
    hits = pd.read_parquet(f"{sf001}/search_hits.parquet").sort_values(["raised_at", "hit_id"])
    last, expected = {}, {}
    for h in hits.itertuples():
        key = (h.user_id, h.rule_type, h.source_name, h.listing_id)
        alert = key not in last or h.raised_at - last[key] >= pd.Timedelta(hours=24)
        if alert:
            last[key] = h.raised_at
        day = expected.setdefault((h.search_id, h.raised_at.date()), ([], []))
        day[0 if alert else 1].append(h.hit_id)
    got = {(r.search_id, r.digest_date): (r.alerts, r.suppressed, r.alert_hits)
           for r in analytics_jobs.alert_digest_job(spark, sf001).collect()}
    assert got == {k: (len(a), len(s), sorted(a)) for k, (a, s) in expected.items()}


def test_health_counts_drops_and_keeps_the_last_error(spark):
    sources = spark.createDataFrame(
        [("Uno", None, "portal", None), ("Dos", "dos", "forum", "old"), ("uno", None, "portal", None)],
        "source_name string, source_key string, source_type string, last_error string").select(
        "*", F.lit(0).alias("entry_pos"), *[F.lit(None).cast("string").alias(c) for c in ("platform", "state", "municipality", "language")],
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("last_crawled_at", "last_success_at")])
    rows = [(1, "uno.json", 1, 0, "{}"), (2, "uno.json", 1, 0, '{"a": 1}'), (3, "uno.json", 2, 5, "{"), (4, "uno.json", 2, 5, "{}"),
            (5, "uno.json", 3, 6, '{"price": "n/d"}'), (6, "other.json", 4, 9, "{")]
    records = spark.createDataFrame([(i, f, d, 0, DAY + timedelta(hours=h), p) for i, f, d, h, p in rows],
                                    "record_id long, source_file string, drop_id long, item_pos int, arrived_at timestamp_ntz, payload string")
    health = quality.ingest_health(records, sources)
    assert {tuple(r) for r in health.collect()} == {
        ("uno", 3, 5, 2, DAY + timedelta(hours=6), DAY, "bad_number"), ("dos", 0, 0, 0, None, None, None)}
    updated = {r.source_name: (r.last_crawled_at, r.last_error) for r in quality.with_crawl_fields(sources, health).collect()}
    assert updated == {"Uno": (DAY + timedelta(hours=6), "bad_number"), "uno": (DAY + timedelta(hours=6), "bad_number"), "Dos": (None, "old")}


def test_health_covers_every_record_of_registered_files(spark, sf001):
    health = ingest_jobs.ingest_health_job(spark, sf001)
    attached = ingest_jobs.attach_source_job(spark, sf001).select("record_id").distinct().count()
    total = health.agg(F.sum("records"), F.sum("errors")).first()
    assert tuple(total) == (attached, ingest_jobs.feed_quarantine_job(spark, sf001).count())
