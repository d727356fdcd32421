"""Listing insight jobs and exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.operators import anomalies, insights, topics
from tejado.plans.common import DEFAULT_AS_OF, write_outputs
from tejado.sources.files import write_json_document
from tejado.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def listing_changes_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return insights.listing_changes(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "listing_batches"), as_of)


def price_drop_alerts_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return insights.price_drop_alerts(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "listing_batches"),
                                      _t(spark, tables_dir, "saved_searches"), as_of)


def saved_search_matches_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return insights.saved_search_matches(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "listing_batches"),
                                         _t(spark, tables_dir, "saved_searches"), as_of)


def price_per_m2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.price_per_m2(_t(spark, tables_dir, "listings"))


def price_histogram_job(spark: SparkSession, tables_dir: str, width: float = 500_000) -> DataFrame:
    return insights.price_histogram(_t(spark, tables_dir, "listings"), width)


def inventory_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.inventory_trend(_t(spark, tables_dir, "listings"))


def days_on_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.days_on_market(_t(spark, tables_dir, "listings"))


def price_heatmap_job(spark: SparkSession, tables_dir: str, cell: float = 0.01) -> DataFrame:
    return insights.price_heatmap(_t(spark, tables_dir, "listings"), cell)


def cross_source_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.cross_source_duplicates(_t(spark, tables_dir, "listings"))


def unique_properties_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the map from listings to properties, and return one record for each property."""
    listings = _t(spark, tables_dir, "listings")
    paths = write_outputs(spark, "unique_properties", {"listing_properties": insights.property_of_listing(listings)}, out_dir)
    return insights.unique_properties(listings, spark.read.parquet(paths["listing_properties"]))


def market_anomalies_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return anomalies.market_anomalies(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "community_content"), as_of)


def median_price_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.median_price_approx(_t(spark, tables_dir, "listings"))


def distinct_authors_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.distinct_authors_approx(_t(spark, tables_dir, "community_content"))


def listing_geojson_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.listing_geojson(_t(spark, tables_dir, "listings"))


def price_history_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return insights.price_history(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "listing_batches"), as_of)


def absorption_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.absorption_rate(_t(spark, tables_dir, "listings"))


def municipality_geojson_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all municipalities as one GeoJSON FeatureCollection, and return them."""
    rows = insights.municipality_geojson(_t(spark, tables_dir, "listings"))
    path = write_outputs(spark, "municipality_geojson", {"municipalities": rows}, out_dir)["municipalities"]
    written = spark.read.parquet(path)
    write_json_document(spark, f"{path}.geojson", [
        '{"type": "FeatureCollection", "features": [\n', written.select("feature"), "]}\n"])
    return written


def territory_dossier_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Write the brief of every neighbourhood with its update time, and return the briefs."""
    rows = insights.territory_dossier(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "community_content"), as_of)
    dated = rows.withColumn("updated_at", F.lit(as_of).cast("timestamp_ntz"))
    paths = write_outputs(spark, "territory_dossier", {"territory_dossiers": dated}, out_dir)
    return spark.read.parquet(paths["territory_dossiers"]).drop("updated_at")


def topic_clusters_job(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    return topics.topic_clusters(_t(spark, tables_dir, "community_content"), k)


def intent_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.intent_classification(_t(spark, tables_dir, "community_content"))


def compliant_listing_export_job(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF,
                                 out_dir: str | None = None) -> DataFrame:
    """Write the compliant listing export as CSV and the export log with one row appended; return the rows."""
    from tejado.sources.reports import append_export_log, write_csv

    rows = insights.compliant_listings(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "feed_sources"))
    paths = write_outputs(spark, "compliant_listing_export", {"compliant_listings": rows}, out_dir)
    folder = paths["compliant_listings"].rsplit("/", 1)[0]
    written = spark.read.parquet(paths["compliant_listings"])
    filename = f"compliant_listings_{as_of.strftime('%Y%m%d_%H%M%S')}.csv"
    write_csv(written.orderBy("id"), f"{folder}/{filename}")
    append_export_log(_t(spark, tables_dir, "export_history"), "compliant_listings", "csv", filename, {}, as_of,
                      f"{folder}/export_history")
    return written
