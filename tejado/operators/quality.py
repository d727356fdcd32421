"""Data quality: schema contract checks, delete rules and load counts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.functions.text import file_key, registry_key
from tejado.operators.ingest import feed_quarantine


def contract_validation(listings: DataFrame) -> DataFrame:
    """Listings breaking the listing contract, with every broken rule named in a fixed order.

    Key uniqueness is a grouped count joined back (not a window), so a hot
    key is pre-aggregated on the map side and AQE can split the join.
    """
    dup = (listings.groupBy("source_name", "listing_id").count().filter(F.col("count") > 1)
           .select("source_name", "listing_id", F.lit(True).alias("_dup")))
    j = listings.join(dup, ["source_name", "listing_id"], "left")

    def required(c):
        return F.trim(F.coalesce(F.col(c), F.lit(""))) == ""

    rules = [
        ("listing_id_required", required("listing_id")),
        ("source_name_required", required("source_name")),
        ("legal_status_required", required("legal_status")),
        ("key_not_unique", F.col("_dup").isNotNull()),
        ("price_negative", F.col("price") < 0),
        ("counts_negative", (F.col("bedrooms") < 0) | (F.col("bathrooms") < 0) | (F.col("parking_spaces") < 0)),
        ("area_negative", (F.col("square_meters") < 0) | (F.col("lot_meters") < 0)),
        ("latitude_range", (F.col("latitude") < -90) | (F.col("latitude") > 90)),
        ("longitude_range", (F.col("longitude") < -180) | (F.col("longitude") > 180)),
        ("currency_length", F.char_length("currency") > 10),
        ("source_name_length", F.char_length("source_name") > 255),
    ]
    errors = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return j.select("id", errors.alias("errors")).filter(F.size("errors") > 0)


CONTENT_TYPES = ("forum_posts", "questions_answers", "discussions", "comments", "public_social_posts",
                 "public_video_comments", "articles", "community_discussions", "housing_program_questions",
                 "real_estate_investment_discussions", "community_discussion")
MAX_LENGTHS = {255: ("content_id", "source_key", "source_name", "author_display_name", "discussion_id", "comment_id",
                     "state", "municipality", "neighborhood"),
               100: ("source_type", "platform", "content_type", "property_type"),
               50: ("sentiment", "legal_status"), 20: ("language",)}


def post_validation(posts: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Posts breaking the post contract, with every broken rule named in a fixed order."""
    repeated = (posts.groupBy("source_name", "content_id").count().filter("count > 1")
                .select("source_name", "content_id", F.lit(True).alias("_repeated")))
    known = feed_sources.select(registry_key(F.col("source_key"), F.col("source_name")).alias("source_key"),
                                F.lit(True).alias("_known")).distinct()
    rows = posts.join(repeated, ["source_name", "content_id"], "left").join(F.broadcast(known), "source_key", "left")

    def blank(c):
        return F.trim(F.coalesce(F.col(c), F.lit(""))) == ""

    too_long = [F.coalesce(F.char_length(c) > size, F.lit(False)) for size, names in MAX_LENGTHS.items() for c in names]
    rules = [(f"{c}_required", blank(c)) for c in ("content_id", "source_key", "source_name", "source_type", "platform")]
    rules += [
        ("crawl_timestamp_required", F.col("crawl_timestamp").isNull()),
        ("content_type_allowed", ~F.col("content_type").isin(*CONTENT_TYPES)),
        ("key_not_unique", F.col("_repeated")),
        ("source_key_unknown", ~blank("source_key") & F.col("_known").isNull()),
        ("too_long", reduce(or_, too_long)),
    ]
    errors = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return rows.select("id", errors.alias("errors")).filter(F.size("errors") > 0)


def ingest_health(feed_records: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """What each registered source delivered, and when it last arrived, succeeded (no bad record in a drop) and failed."""
    keys = feed_sources.select(registry_key(F.col("source_key"), F.col("source_name")).alias("source_key")).distinct()
    records = (feed_records.select("record_id", file_key(F.col("source_file")).alias("source_key"), "drop_id", "arrived_at")
               .join(feed_quarantine(feed_records, feed_sources).select("record_id", "reason"), "record_id", "left"))
    failure = F.when(F.col("reason").isNotNull(), F.struct("arrived_at", "record_id", "reason"))
    drops = records.groupBy("source_key", "drop_id").agg(
        F.count(F.lit(1)).alias("records"), F.count("reason").alias("errors"), F.max("arrived_at").alias("arrived_at"),
        F.max(failure).alias("failure"))
    sources = drops.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("drops"), F.sum("records").alias("records"), F.sum("errors").alias("errors"),
        F.max("arrived_at").alias("last_crawled_at"), F.max(F.when(F.col("errors") == 0, F.col("arrived_at"))).alias("last_success_at"),
        F.max("failure").alias("failure"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("drops", "records", "errors")]
    return keys.join(sources, "source_key", "left").select(
        "source_key", *counts, "last_crawled_at", "last_success_at", F.col("failure.reason").alias("last_error"))


def with_crawl_fields(feed_sources: DataFrame, health: DataFrame) -> DataFrame:
    """Registry entries with the crawl fields of the sources that delivered records brought up to date."""
    fields = ["last_crawled_at", "last_success_at", "last_error"]
    found = health.filter("records > 0").select(F.col("source_key").alias("_key"), F.struct(*fields).alias("_new"))
    entries = feed_sources.join(found, registry_key(F.col("source_key"), F.col("source_name")) == F.col("_key"), "left")
    return entries.withColumns({c: F.when(F.col("_key").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in fields}) \
        .drop("_key", "_new")


def referential_cleanup(listings: DataFrame, followups: DataFrame, alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(follow-ups of existing listings, alerts with gone listings detached).

    Alerts without a listing don't pass through the join, where they would
    all meet under one key.
    """
    ids = listings.select(F.col("id").alias("property_id"), F.lit(True).alias("_stored")).distinct()
    linked = alerts.filter(F.col("property_id").isNotNull()).join(ids, "property_id", "left")
    checked = linked.withColumn("property_id", F.when(F.col("_stored"), F.col("property_id"))).select(*alerts.columns)
    return followups.join(ids, "property_id", "left_semi"), checked.unionByName(alerts.filter("property_id is null"))


def cleanup_summary(followups: DataFrame, alerts: DataFrame) -> DataFrame:
    return (followups.select(F.lit("property_followups").alias("table_name"), F.col("id").alias("row_id"),
                             "property_id")
            .unionByName(alerts.select(F.lit("monitoring_alerts").alias("table_name"), F.col("id").alias("row_id"),
                                       "property_id")))


def table_counts(listings: DataFrame, community: DataFrame, feed_sources: DataFrame) -> DataFrame:
    keys = feed_sources.select(registry_key(F.col("source_key"), F.col("source_name")).alias("k"))
    return (listings.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("properties").alias("table_name"), "row_count")
            .unionByName(community.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("community_content").alias("table_name"), "row_count"))
            .unionByName(keys.agg(F.count_distinct("k").alias("row_count"))
                         .select(F.lit("source_registry").alias("table_name"), "row_count")))
