"""Market jobs over the stored listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tejado.operators import market
from tejado.sources.tables import read_table


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def source_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.source_summary(_listings(spark, tables_dir))


def city_metrics_job(spark: SparkSession, tables_dir: str, **market_filter) -> DataFrame:
    return market.city_metrics(_listings(spark, tables_dir), **market_filter)


def property_type_metrics_job(spark: SparkSession, tables_dir: str, **market_filter) -> DataFrame:
    return market.property_type_metrics(_listings(spark, tables_dir), **market_filter)


def state_price_band_job(spark: SparkSession, tables_dir: str, **market_filter) -> DataFrame:
    return market.state_price_band_metrics(_listings(spark, tables_dir), **market_filter)


def listing_summary_job(spark: SparkSession, tables_dir: str, **listing_filter) -> DataFrame:
    return market.listing_summary(_listings(spark, tables_dir), **listing_filter)


def listing_facets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.listing_facets(_listings(spark, tables_dir))


def listing_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.listing_mix(_listings(spark, tables_dir))


def priority_score_job(spark: SparkSession, tables_dir: str, **listing_filter) -> DataFrame:
    return market.priority_score(_listings(spark, tables_dir), **listing_filter)


def priority_top5_job(spark: SparkSession, tables_dir: str, **listing_filter) -> DataFrame:
    return market.priority_top5(_listings(spark, tables_dir), **listing_filter)


def listing_page_job(spark: SparkSession, tables_dir: str, **page) -> DataFrame:
    return market.listing_page(_listings(spark, tables_dir), **page)


def report_slugs_job(spark: SparkSession, tables_dir: str, min_price=None, max_price=None) -> DataFrame:
    return market.report_slugs(_listings(spark, tables_dir), min_price, max_price)
