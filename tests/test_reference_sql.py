"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from tejado.plans import analytics_jobs, ingest_jobs, insight_jobs, market_jobs
from tejado.reference_sql import reference_sql, reference_sql_names
from tests.helpers import assert_same_rows, duckdb_rows

JOBS = {
    "source_summary": market_jobs.source_summary_job,
    "city_metrics": market_jobs.city_metrics_job,
    "property_type_metrics": market_jobs.property_type_metrics_job,
    "state_price_band_metrics": market_jobs.state_price_band_job,
    "listing_summary": market_jobs.listing_summary_job,
    "listing_facets": market_jobs.listing_facets_job,
    "listing_mix": market_jobs.listing_mix_job,
    "priority_score": market_jobs.priority_score_job,
    "priority_top5": market_jobs.priority_top5_job,
    "community_quick_stats": analytics_jobs.community_quick_stats_job,
    "sentiment_mix": analytics_jobs.sentiment_mix_job,
    "trending_questions": analytics_jobs.trending_questions_job,
    "location_activity": analytics_jobs.location_activity_job,
    "source_share": analytics_jobs.source_share_job,
    "export_activity": analytics_jobs.export_activity_job,
    "recent_exports": analytics_jobs.recent_exports_job,
    "alerts_ledger": analytics_jobs.alerts_ledger_job,
    "contacts_directory": analytics_jobs.contacts_directory_job,
    "kpi_load": ingest_jobs.kpi_load_job,
    "kpi_summary": analytics_jobs.kpi_summary_job,
    "table_counts": ingest_jobs.table_counts_job,
    "topic_evolution": analytics_jobs.topic_evolution_job,
    "intent_concerns": analytics_jobs.intent_concerns_job,
    "price_histogram": insight_jobs.price_histogram_job,
    "days_on_market": insight_jobs.days_on_market_job,
    "price_per_m2": insight_jobs.price_per_m2_job,
    "listing_followups": analytics_jobs.listing_followups_job,
    "contract_validation": ingest_jobs.contract_validation_job,
    "concern_share": analytics_jobs.concern_share_job,
    "concerns_by_intent": analytics_jobs.concerns_by_intent_job,
    "inventory_trend": insight_jobs.inventory_trend_job,
    "absorption_rate": insight_jobs.absorption_rate_job,
    "territory_dossier": insight_jobs.territory_dossier_job,
    "post_validation": ingest_jobs.post_validation_job,
    "price_heatmap": insight_jobs.price_heatmap_job,
    "compliant_listing_export": insight_jobs.compliant_listing_export_job,
    "referential_cleanup": ingest_jobs.referential_cleanup_job,
    "followups_append": ingest_jobs.followups_append_job,
    "contacts_append": ingest_jobs.contacts_append_job,
    "unique_properties": insight_jobs.unique_properties_job,
    "sentiment_daily": analytics_jobs.sentiment_daily_job,
    "topic_pivot": analytics_jobs.topic_pivot_job,
    "location_trends": analytics_jobs.location_trends_job,
    "location_ranking": analytics_jobs.location_ranking_job,
    "latest_content": analytics_jobs.latest_content_job,
    "insight_signals": analytics_jobs.insight_signals_job,
    "market_anomalies": insight_jobs.market_anomalies_job,
    "discussion_threads": analytics_jobs.discussion_threads_job,
    "neighborhood_profiles": analytics_jobs.neighborhood_profiles_job,
}


def test_every_sql_file_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql_names()))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, tables_dir)
    cols, expected = duckdb_rows(reference_sql(name), tables_dir)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, tol=1e-9)
