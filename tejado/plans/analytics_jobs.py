"""Community, trend and operations jobs over the stored tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.operators import community, operations, trends
from tejado.plans.common import DEFAULT_AS_OF, write_outputs
from tejado.sources.tables import read_table

DEFAULT_DAY = DEFAULT_AS_OF.date()


def _posts(spark, tables_dir):
    return read_table(spark, tables_dir, "community_content")


def community_quick_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community.community_quick_stats(_posts(spark, tables_dir))


def sentiment_mix_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY) -> DataFrame:
    return community.sentiment_mix(_posts(spark, tables_dir), as_of)


def trending_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community.trending_questions(_posts(spark, tables_dir))


def location_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community.location_activity(_posts(spark, tables_dir))


def source_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community.source_share(_posts(spark, tables_dir))


def discussion_facets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community.discussion_facets(_posts(spark, tables_dir))


def executive_summary_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          filters: dict[str, str] | None = None) -> DataFrame:
    return community.executive_summary(_posts(spark, tables_dir), as_of, filters)


def discussion_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community.discussion_view(_posts(spark, tables_dir))


def discussion_page_job(spark: SparkSession, tables_dir: str, **page) -> DataFrame:
    return community.discussion_page(_posts(spark, tables_dir), **page)


def discussion_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return community.discussion_threads(_posts(spark, tables_dir))


def neighborhood_profiles_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY) -> DataFrame:
    return trends.neighborhood_profiles(_posts(spark, tables_dir), as_of)


def latest_content_job(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return community.latest_content(_posts(spark, tables_dir), n)


def sentiment_daily_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY, days: int = 30) -> DataFrame:
    return trends.sentiment_daily(_posts(spark, tables_dir), as_of, days)


def topic_evolution_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY, days: int = 90) -> DataFrame:
    return trends.topic_evolution(_posts(spark, tables_dir), as_of, days)


def topic_pivot_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY, days: int = 90,
                    topics=trends.PIVOT_TOPICS) -> DataFrame:
    return trends.topic_pivot(_posts(spark, tables_dir), as_of, days, topics)


def topic_trends_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY, days: int = 7) -> DataFrame:
    return trends.topic_trends(_posts(spark, tables_dir), as_of, days)


def intent_concerns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.intent_concerns(_posts(spark, tables_dir))


def concern_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.concern_share(_posts(spark, tables_dir))


def concerns_by_intent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.concerns_by_intent(_posts(spark, tables_dir))


def location_trends_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY, days: int = 7) -> DataFrame:
    return trends.location_trends(_posts(spark, tables_dir), read_table(spark, tables_dir, "listings"), as_of, days)


def location_ranking_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY, days: int = 7,
                         metric: str = "mentions") -> DataFrame:
    return trends.location_ranking(_posts(spark, tables_dir), read_table(spark, tables_dir, "listings"),
                                   as_of, days, metric)


def insight_signals_job(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_DAY, days: int = 7) -> DataFrame:
    return trends.insight_signals(_posts(spark, tables_dir), as_of, days)


def keyword_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.keyword_matches(read_table(spark, tables_dir, "watch_lists"),
                                      read_table(spark, tables_dir, "listings"))


def new_alerts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """New alert rows; the alert table with them appended is written as a new snapshot."""
    alerts = read_table(spark, tables_dir, "monitoring_alerts")
    new = operations.new_alerts(read_table(spark, tables_dir, "watch_lists"),
                                read_table(spark, tables_dir, "listings"), alerts)
    paths = write_outputs(spark, "new_alerts", {"new_alerts": new}, out_dir)
    written = spark.read.parquet(paths["new_alerts"])
    start = alerts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_start"))
    from tejado.operators.merge import assign_ids

    appended = assign_ids(written.withColumn("created_at", F.lit(DEFAULT_AS_OF).cast("timestamp_ntz")), start,
                          ["keyword", "property_id"])
    folder = paths["new_alerts"].rsplit("/", 1)[0]
    alerts.unionByName(appended.select(*alerts.columns)).write.parquet(f"{folder}/monitoring_alerts")
    return written


def kpi_summary_job(spark: SparkSession, tables_dir: str, today: date = DEFAULT_DAY) -> DataFrame:
    return operations.kpi_summary(read_table(spark, tables_dir, "kpi_submissions"), today)


def contacts_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.contacts_directory(read_table(spark, tables_dir, "alliance_contacts"))


def alerts_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.alerts_ledger(read_table(spark, tables_dir, "monitoring_alerts"))


def recent_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.recent_exports(read_table(spark, tables_dir, "export_history"))


def export_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.export_activity(read_table(spark, tables_dir, "export_history"))


def listing_followups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.listing_followups(read_table(spark, tables_dir, "listings"),
                                        read_table(spark, tables_dir, "property_followups"))


def alert_digest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every hit marked as an alert or as suppressed, and return the daily digest of each saved search."""
    marked = operations.marked_hits(read_table(spark, tables_dir, "search_hits"))
    paths = write_outputs(spark, "alert_digest", {"marked_hits": marked}, out_dir)
    return operations.alert_digest(spark.read.parquet(paths["marked_hits"]))
