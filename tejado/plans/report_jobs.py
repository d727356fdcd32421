"""Report-writing jobs: the market report files and the community report bundle."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.functions.fold import fold_ascii
from tejado.functions.text import slug_ascii
from tejado.operators import community, market, trends
from tejado.operators.filters import market_filter
from tejado.plans.common import DEFAULT_AS_OF
from tejado.session import run_folder
from tejado.sources.files import count_listed_items, write_json_document
from tejado.sources.reports import append_export_log, read_csv, write_csv, write_json
from tejado.sources.tables import read_table


def _manifest(spark: SparkSession, entries: list[tuple[str, str, DataFrame]]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), F.lit(path).alias("path"),
                                                            "rows") for name, path, df in entries]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def market_report_job(spark: SparkSession, tables_dir: str, state: str | None = None, min_price=None,
                      max_price=None, out_dir: str | None = None) -> DataFrame:
    """Write the city, property-type and state-band reports under a filter-derived name, and the
    source summary, as CSV with headers; return (report, path, rows) of each file."""
    listings = read_table(spark, tables_dir, "listings")
    market_filter(listings, state, min_price, max_price)  # refuses bad filters before anything is written
    folder = out_dir or run_folder(spark, "market_report")
    named = market.report_stem(F.lit(state).cast("string"), F.lit(min_price).cast("double"), F.lit(max_price).cast("double"))
    stem = spark.range(1).select(named).first()[0]
    reports = {
        f"{stem}_city_metrics": market.city_metrics(listings, state, min_price, max_price),
        f"{stem}_property_type_metrics": market.property_type_metrics(listings, state, min_price, max_price),
        f"{stem}_state_price_band_metrics": market.state_price_band_metrics(listings, state, min_price, max_price),
        "source_summary": market.source_summary(listings),
    }
    entries = []
    for name, df in reports.items():
        path = f"{folder}/{name}.csv"
        write_csv(df, path, single_file=True)
        entries.append((name, path, read_csv(spark, path, df.columns)))
    return _manifest(spark, entries)


def report_sections(posts: DataFrame, listings: DataFrame, as_of: datetime, filters: dict[str, str],
                    days: int = 7) -> dict[str, DataFrame]:
    """The community report: summary, eight sections and the raw data, as lazy DataFrames.

    The location, source, intent, sentiment and search filters narrow the
    discussions and the raw data.
    """
    day = as_of.date()
    empty = F.lit("").cast("string")
    tq = community.trending_questions(posts).select(
        "id", "question", "mentions", "trend", *[empty.alias(c) for c in
                                                 ("source", "location", "intent", "sentiment", "first_seen", "last_seen")])
    tt = trends.topic_trends(posts, day, days)
    topics = tt.select("topic", "mentions", "growth_percent", empty.alias("sentiment"),
                       F.col("trend_direction").alias("trend"))
    trend_rows = tt.select("topic", "mentions", "previous_mentions", "growth_percent", "trend_direction",
                           empty.alias("explanation"), empty.alias("opportunity"))
    hoods = trends.location_trends(posts, listings, day, days).select(
        "neighborhood", "mentions", F.col("trend_percent").alias("growth_percent"), "sentiment",
        F.col("mentions").alias("discussion_count"))
    discussions = community.filter_discussions(community.discussion_view(posts), **{
        k: filters.get(k) or None for k in ("location", "source", "sentiment", "intent", "search")})
    return {
        "executive_summary": community.executive_summary(posts, as_of, filters),
        "trending_questions": tq,
        "sources": community.source_share(posts),
        "topics": topics,
        "sentiment": community.sentiment_mix(posts, day),
        "concerns": trends.concern_share(posts),
        "discussions": discussions,
        "trends": trend_rows,
        "neighborhoods": hoods,
        "raw_data": discussions,
    }


def analytics_export_job(spark: SparkSession, tables_dir: str, format_name: str = "csv",
                         filters: dict[str, str] | None = None, as_of: datetime = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Write the community report bundle as CSV with a BOM or as JSON, and log the export."""
    if format_name not in ("csv", "json"):
        raise ValueError("format must be csv or json")
    filters = filters or {}
    posts = read_table(spark, tables_dir, "community_content")
    sections = report_sections(posts, read_table(spark, tables_dir, "listings"), as_of, filters)
    folder = out_dir or run_folder(spark, "analytics_export")
    parts = [slug_ascii(fold_ascii(F.lit(filters.get(key) or default)), "-")
             for key, default in (("location", "all locations"), ("date_range", "current view"))]
    bundle = spark.range(1).select(F.concat_ws("-", F.lit("community-report"), *parts)).first()[0] + f".{format_name}"
    entries = []
    for name, df in sections.items():
        path = f"{folder}/{bundle}/{name}"
        if format_name == "csv":
            write_csv(df, path, bom=True, single_file=name not in ("discussions", "raw_data"))
            back = read_csv(spark, path, df.columns)
        else:
            write_json(df, path)
            back = spark.read.schema(df.schema).json(path)
        entries.append((name, path, back))
    append_export_log(read_table(spark, tables_dir, "export_history"), "community_report", format_name, bundle,
                      filters, as_of, f"{folder}/export_history")
    return _manifest(spark, entries)


# Sections of the JSON report, by their name there.
JSON_SECTIONS = {"Trending Questions": "trending_questions", "Sources": "sources", "Topics": "topic_trends",
                 "Trends": "topic_trends", "Sentiment": "sentiment", "Concerns": "concerns",
                 "Neighborhoods": "location_activity", "Discussions": "discussions"}


def report_json_job(spark: SparkSession, tables_dir: str, filters: dict[str, str] | None = None,
                    as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write the community report as one JSON document, ``{"filters": ..., "data": {section: [records]}}``, and log it.

    The location, source, intent, sentiment and search filters narrow the
    discussions.  NULL values are written out and accents stay as they are.
    Returns ``section, records`` as counted in the written document.
    """
    filters = filters or {}
    posts = read_table(spark, tables_dir, "community_content")
    tables = {
        "trending_questions": community.trending_questions(posts),
        "sources": community.source_share(posts),
        "topic_trends": trends.topic_trends(posts, as_of.date()),
        "sentiment": community.sentiment_mix(posts, as_of.date()),
        "concerns": trends.concern_share(posts),
        "location_activity": community.location_activity(posts),
        "discussions": community.filter_discussions(community.discussion_view(posts), **{
            key: filters.get(key) or None for key in ("location", "source", "sentiment", "intent", "search")}),
    }
    pieces: list[str | DataFrame] = [f'{{"filters": {json.dumps(filters, ensure_ascii=False)}, "data": {{']
    for at, (section, name) in enumerate(JSON_SECTIONS.items()):
        rows = tables[name]
        record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        pieces += [f'{"," if at else ""}\n"{section}": [', rows.select(record), "]"]
    folder = out_dir or run_folder(spark, "report_json")
    path = f"{folder}/community-report.json"
    write_json_document(spark, path, [*pieces, "}}\n"])
    append_export_log(read_table(spark, tables_dir, "export_history"), "community_report", "json", "community-report.json",
                      filters, as_of, f"{folder}/export_history")
    return count_listed_items(spark, path).withColumnsRenamed({"list": "section", "items": "records"})
