"""Physical plans: filters and column pruning reach the scan, bounded sides are broadcast,
and no Python evaluation runs in the listed jobs."""

import pytest

from tejado.operators.merge import keyed_upsert
from tejado.plans import analytics_jobs, ingest_jobs, insight_jobs, market_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_bounds_and_columns_reach_the_scan(spark, sf001):
    p = plan(market_jobs.city_metrics_job(spark, sf001, min_price=1_000_000, max_price=5_000_000))
    assert "GreaterThanOrEqual(price,1000000" in p and "LessThanOrEqual(price,5000000" in p
    assert "ReadSchema: struct<price:decimal(18,2),state:string,municipality:string>" in p


def test_bounded_sides_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(ingest_jobs.attach_source_job(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan(analytics_jobs.keyword_matches_job(spark, sf001))


def test_upserts_broadcast_neither_table(spark):
    stored = spark.range(1, 2).selectExpr("id", "'a' AS k", "5 AS v")
    batch = spark.range(1, 3).selectExpr("if(id = 1, 'a', 'b') AS k", "int(id + 5) AS v", "id AS seq")
    merged = keyed_upsert(stored, batch, ["k"], ["v"], ["seq"], "id")
    assert "BroadcastHashJoin" not in plan(merged)
    assert sorted((r.k, r.v) for r in merged.collect()) == [("a", 6), ("b", 7)]


@pytest.mark.parametrize("job", [
    market_jobs.source_summary_job, market_jobs.priority_top5_job, market_jobs.listing_page_job,
    ingest_jobs.dedupe_first_job, ingest_jobs.normalize_listings_job, ingest_jobs.contract_validation_job,
    analytics_jobs.community_quick_stats_job, analytics_jobs.topic_trends_job, analytics_jobs.listing_followups_job,
    analytics_jobs.contacts_directory_job, insight_jobs.price_per_m2_job, insight_jobs.saved_search_matches_job,
    insight_jobs.intent_classification_job,
])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_top_k_cuts_before_numbering(spark, sf001):
    p = plan(analytics_jobs.latest_content_job(spark, sf001))
    assert "TakeOrderedAndProject" in p
