"""Operations: keyword watch lists and alerts, KPIs, follow-ups, contacts and the export log."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tejado.functions.text import strip_space
from tejado.operators.loads import kpi_load
from tejado.operators.ordering import global_position, rank_small, rank_within

APPOINTMENTS_TARGET = 10  # per week
PROPERTIES_TARGET = 20  # per day


def watch_keywords(watch_lists: DataFrame) -> DataFrame:
    """(list_id, keyword): comma-separated items, stripped, empty ones dropped, one row per distinct pair."""
    items = watch_lists.select("list_id", F.explode(F.split(F.col("entered_text"), ",")).alias("item"))
    return (items.select("list_id", strip_space(F.col("item")).alias("keyword"))
            .filter(F.col("keyword") != "").distinct())


def like_escape(keyword):
    """lower('%' + keyword + '%') as a Spark LIKE pattern.

    A backslash makes the next character literal.  At the end of a keyword
    that is the closing '%', so the text must then end in a per cent sign.
    Spark accepts escapes of '%', '_' and a backslash only; before any other
    character the backslash is dropped.
    """
    k = F.lower(F.concat(F.lit("%"), keyword, F.lit("%")))
    return F.regexp_replace(k, r"(\\[%_\\])|\\", "$1")


def _matches(keywords: DataFrame, listings: DataFrame) -> DataFrame:
    """``keywords`` with ``property_id, source_name`` of each listing whose lower(title + ' ' + description) matches.

    The keywords come from a fixed-size operator table, so they are
    broadcast and each listing is scanned once against all of them.
    """
    kw = (keywords.withColumn("_pattern", like_escape(F.col("keyword")))
          .withColumn("_plain", ~F.col("keyword").rlike(r"[%_\\]")).withColumn("_lower", F.lower(F.col("keyword"))))
    text = F.lower(F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("description"), F.lit(""))))
    l = listings.select(F.col("id").alias("property_id"), "source_name", text.alias("_text"))
    # A keyword without wildcards or escapes is a plain substring test; LIKE (a regex per pattern) only otherwise.
    match = F.when(F.col("_plain"), F.col("_text").contains(F.col("_lower"))).otherwise(
        F.like(F.col("_text"), F.col("_pattern")))
    return l.join(F.broadcast(kw), match).select(*keywords.columns, "property_id", "source_name")


def keyword_matches(watch_lists: DataFrame, listings: DataFrame) -> DataFrame:
    """Each watch list's keywords with the listings that they match; listing ids must be unique."""
    return _matches(watch_keywords(watch_lists), listings)


def new_alerts(watch_lists: DataFrame, listings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Keyword hits not yet stored for that exact keyword and listing, as alert rows; listing ids must be unique."""
    hits = _matches(watch_keywords(watch_lists).select("keyword").distinct(), listings)
    stored = alerts.filter(F.col("property_id").isNotNull()).select("keyword", "property_id")
    return hits.join(stored, ["keyword", "property_id"], "left_anti").select(
        "keyword", "property_id", "source_name", F.lit("new").alias("status"),
        F.lit(None).cast("string").alias("notes"))


HIT_CONDITION = ["user_id", "rule_type", "source_name", "listing_id"]
QUIET_HOURS = 24


def marked_hits(hits: DataFrame) -> DataFrame:
    """``hits`` with ``alert``: whether a hit raises one, or repeats a condition alerted less than 24 hours before.

    Hits of one condition (user, rule and listing) are read in time order
    as a stream that remembers only the last alert, so a condition may have
    any number of hits.
    """
    quiet = pd.Timedelta(hours=QUIET_HOURS)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        condition, last_alert = None, None
        for batch in batches:
            alerts = []
            for *key, raised_at in batch[[*HIT_CONDITION, "raised_at"]].itertuples(index=False, name=None):
                raises = key != condition or raised_at - last_alert >= quiet
                if raises:
                    condition, last_alert = key, raised_at
                alerts.append(raises)
            yield batch.assign(alert=alerts)

    columns = ["hit_id", "search_id", *HIT_CONDITION, "raised_at"]
    ordered = hits.select(*columns).repartition(*HIT_CONDITION).sortWithinPartitions(*HIT_CONDITION, "raised_at", "hit_id")
    return ordered.mapInPandas(mark, StructType([*ordered.schema.fields, StructField("alert", BooleanType())]))


def alert_digest(marked: DataFrame) -> DataFrame:
    """Alerts and suppressed hits of each saved search and day, with the ids of the hits that raised an alert."""
    return marked.groupBy("search_id", F.to_date("raised_at").alias("digest_date")).agg(
        F.count_if("alert").alias("alerts"), F.count_if(~F.col("alert")).alias("suppressed"),
        F.sort_array(F.collect_list(F.when(F.col("alert"), F.col("hit_id")))).alias("alert_hits"))


def kpi_summary(submissions: DataFrame, today: date = date(2026, 12, 31)) -> DataFrame:
    """Appointments and mean listings added over the recorded days from today - 30 on."""
    days = kpi_load(submissions).filter(F.col("metric_date") >= F.date_sub(F.lit(today).cast("date"), 30))
    return days.agg(F.count(F.lit(1)).alias("days"),
                    F.coalesce(F.sum("appointments"), F.lit(0)).cast("bigint").alias("total_appointments"),
                    F.avg("properties_added").alias("mean_properties_added")).select(
        "days", "total_appointments", "mean_properties_added",
        F.lit(APPOINTMENTS_TARGET).alias("appointments_target"), F.lit(PROPERTIES_TARGET).alias("properties_target"))


def contacts_directory(contacts: DataFrame) -> DataFrame:
    ordered = global_position(contacts, [F.asc_nulls_first("name"), F.asc("id")])
    return ordered.select(F.col("position").cast("int").alias("position"), "id", "name", "role", "company", "phone", "email",
                          F.col("state").alias("location"), "notes")


def alerts_ledger(alerts: DataFrame) -> DataFrame:
    ordered = global_position(alerts, [F.desc("created_at"), F.desc("id")])
    return ordered.select(F.col("position").cast("int").alias("position"), "id", "keyword", "property_id", "source_name", "status", "notes", "created_at")


def recent_exports(exports: DataFrame, n: int = 20) -> DataFrame:
    order = [F.desc("created_at"), F.desc("id")]
    top = exports.orderBy(*order).limit(n)
    return rank_small(top, order, "position").select(
        "position", "id", "report_type", "format", "filename", "filters", "status", "created_at")


def export_activity(exports: DataFrame) -> DataFrame:
    return exports.groupBy("report_type", "format").agg(
        F.count(F.lit(1)).alias("exports"), F.count_if(F.col("status") == "failed").alias("failed"),
        F.max("created_at").alias("last_export"))


def listing_followups(listings: DataFrame, followups: DataFrame) -> DataFrame:
    """Follow-ups of existing listings beside the listing detail, newest note first per listing."""
    l = listings.select(F.col("id").alias("property_id"), "listing_id", "title", "price")
    j = followups.join(l, "property_id")
    ranked = rank_within(j, ["property_id"], [F.desc("created_at"), F.desc("id")], "note_rank")
    return ranked.select(F.col("id").alias("followup_id"), "property_id", "listing_id", "title", "price", "note",
                         "status", "next_follow_up", "created_at", F.col("note_rank").cast("int").alias("note_rank"))
