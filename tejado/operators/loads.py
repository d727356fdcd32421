"""Typed loads: hand-off text to stored types, keyed upserts, validated appends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.functions.numbers import is_decimal_text, is_whole_text, read_decimal, read_whole
from tejado.functions.text import registry_key, strip_space
from tejado.operators.merge import keyed_upsert
from tejado.schemas import COMMUNITY_COLUMNS, LISTING_COLUMNS, LISTING_FIELDS

BATCH_DECIMALS = {"price": (18, 2), "square_meters": (12, 2), "lot_meters": (12, 2),
                  "latitude": (10, 6), "longitude": (10, 6)}
BATCH_COUNTS = ("bedrooms", "bathrooms", "parking_spaces")
ZERO_WHEN_EMPTY = ("price", "square_meters", "lot_meters", "bedrooms", "bathrooms", "parking_spaces")
TEXT_DEFAULTS = {"currency": "MXN", "listing_status": "active", "legal_status": "manual_review"}
BATCH_TIMES = ("created_at", "updated_at", "last_seen_at")

LISTING_KEY = ["source_name", "listing_id"]
POST_KEY = ["source_name", "content_id"]

# Registry columns a later entry for the same key replaces.
REGISTRY_UPDATED = ["source_name", "source_type", "platform", "url", "access_method", "enabled",
                    "content_types", "geographic_scope", "status"]
REGISTRY_COLUMNS = ["source_key", "source_name", "source_type", "platform", "country", "state", "municipality",
                    "language", "url", "access_method", "enabled", "content_types", "geographic_scope",
                    "legal_basis", "allowed_use", "status", "deduplication_strategy"]

# Post columns a later load replaces on conflict.
COMMUNITY_UPDATED = ["title", "content", "source_url", "engagement_metrics", "crawl_timestamp", "legal_status"]


def _batch_checks(batch: DataFrame):
    """(typed column expressions, list of (column, unreadable flag))."""
    typed, flags = {}, []
    for c in LISTING_FIELDS:
        raw = F.coalesce(F.col(c), F.lit(""))
        if c in BATCH_DECIMALS:
            p, s = BATCH_DECIMALS[c]
            val = read_decimal(raw, p, s)
            empty = F.lit(0).cast(f"decimal({p},{s})") if c in ZERO_WHEN_EMPTY else F.lit(None).cast(f"decimal({p},{s})")
            typed[c] = F.when(raw == "", empty).otherwise(val)
            flags.append((c, (raw != "") & (~is_decimal_text(raw) | val.isNull())))
        elif c in BATCH_COUNTS:
            val = read_whole(raw)
            typed[c] = F.when(raw == "", F.lit(0)).otherwise(val)
            flags.append((c, (raw != "") & (~is_whole_text(raw) | val.isNull())))
        elif c in TEXT_DEFAULTS:
            typed[c] = F.when(raw == "", F.lit(TEXT_DEFAULTS[c])).otherwise(F.col(c))
        elif c in BATCH_TIMES:
            typed[c] = None
        else:
            typed[c] = F.col(c)
    return typed, flags


def type_listings_with_errors(batch: DataFrame, as_of: datetime) -> DataFrame:
    """Batch rows typed, with ``bad_columns``: the number columns that did not read."""
    typed, flags = _batch_checks(batch)
    now = F.lit(as_of).cast("timestamp_ntz")
    for c in BATCH_TIMES:
        raw = F.coalesce(F.col(c), F.lit(""))
        typed[c] = F.when(raw == "", now).otherwise(F.trim(raw).try_cast("timestamp_ntz"))
    bad = F.array_compact(F.array(*[F.when(flag, F.lit(c)) for c, flag in flags]))
    return batch.select("row_seq", "batch_id", *[typed[c].alias(c) for c in LISTING_FIELDS],
                        bad.alias("bad_columns"))


def type_listings(batch: DataFrame, as_of: datetime) -> DataFrame:
    """Hand-off rows whose numbers all read, cast to the stored listing types."""
    t = type_listings_with_errors(batch, as_of)
    return t.filter(F.size("bad_columns") == 0).drop("bad_columns")


def listing_batch_quarantine(batch: DataFrame, as_of: datetime) -> DataFrame:
    """Hand-off rows left out of the load, with the columns that did not read."""
    t = type_listings_with_errors(batch, as_of)
    return t.filter(F.size("bad_columns") > 0).select("row_seq", "batch_id", "bad_columns")


def listing_upsert(listings: DataFrame, typed: DataFrame, order_cols: list[str], all_ids: DataFrame | None = None) -> DataFrame:
    """Stored listings after upserting typed listing rows, in order, keyed by (source_name, listing_id)."""
    update = [c for c in LISTING_FIELDS if c not in (*LISTING_KEY, "created_at")]
    batch = typed.select(*LISTING_FIELDS, *order_cols)
    return keyed_upsert(listings.select(*LISTING_COLUMNS), batch, LISTING_KEY, update, order_cols, "id", all_ids)


def listing_load(listings: DataFrame, batch: DataFrame, as_of: datetime) -> DataFrame:
    """Stored listings after applying every typed batch row in (batch_id, row_seq) order."""
    return listing_upsert(listings, type_listings(batch, as_of), ["batch_id", "row_seq"])


def kpi_rejects(submissions: DataFrame) -> DataFrame:
    bad = (F.col("properties_added").isNull() | F.col("appointments").isNull()
           | (F.col("properties_added") < 0) | (F.col("appointments") < 0))
    return submissions.filter(bad)


def kpi_load(submissions: DataFrame) -> DataFrame:
    """One row per metric date: the last valid submission (submitted_at, entry_id) wins."""
    valid = submissions.filter((F.col("properties_added") >= 0) & (F.col("appointments") >= 0))
    last = F.max_by(F.struct("properties_added", "appointments", "notes", "entry_id"),
                    F.struct("submitted_at", "entry_id")).alias("_last")
    return (valid.groupBy("metric_date").agg(last)
            .select("metric_date", "_last.properties_added", "_last.appointments",
                    strip_space(F.col("_last.notes")).alias("notes"), "_last.entry_id"))


def followups_checked(followups: DataFrame, listings: DataFrame) -> DataFrame:
    """Entered follow-ups with ``reason`` NULL when valid, else blank_note or unknown_listing."""
    ids = listings.select(F.col("id").alias("_lid")).distinct()
    j = followups.join(ids, followups["property_id"] == ids["_lid"], "left")
    note = strip_space(F.col("note"))
    reason = (F.when(F.coalesce(note, F.lit("")) == "", "blank_note")
              .when(F.col("_lid").isNull(), "unknown_listing"))
    status = F.when(F.coalesce(F.col("status"), F.lit("")) == "", F.lit("open")).otherwise(F.col("status"))
    return j.select("id", "property_id", note.alias("note"), status.alias("status"), "next_follow_up",
                    "created_at", reason.alias("reason"))


def followups_append(followups: DataFrame, listings: DataFrame) -> DataFrame:
    return followups_checked(followups, listings).filter(F.col("reason").isNull()).drop("reason")


def followups_rejected(followups: DataFrame, listings: DataFrame) -> DataFrame:
    c = followups.select("id", "property_id", "note")
    checked = followups_checked(followups, listings).select("id", "reason")
    return checked.filter(F.col("reason").isNotNull()).join(c, "id")


CONTACT_STRIPPED = ("name", "company", "phone", "email", "state", "municipality", "notes")
CONTACT_COLUMNS = ["id", "name", "role", "company", "phone", "email", "state", "municipality", "notes", "created_at"]


def contacts_append(contacts: DataFrame) -> DataFrame:
    """Contacts with a non-blank name, text fields stripped (role unchanged)."""
    cols = [strip_space(F.col(c)).alias(c) if c in CONTACT_STRIPPED else F.col(c) for c in CONTACT_COLUMNS]
    return contacts.select(*cols).filter(F.coalesce(F.col("name"), F.lit("")) != "")


def contacts_rejected(contacts: DataFrame) -> DataFrame:
    return contacts.filter(F.coalesce(strip_space(F.col("name")), F.lit("")) == "")


def registry_load(feed_sources: DataFrame) -> DataFrame:
    """One registry row per derived key: the last entry sets the updatable columns, the first the rest."""
    src = (feed_sources
           .withColumn("source_key", registry_key(F.col("source_key"), F.col("source_name")))
           .withColumn("enabled", F.coalesce(F.lower(F.col("enabled")) == "true", F.lit(False)))
           .withColumn("content_types", F.coalesce(F.col("content_types"), F.array().cast("array<string>")))
           .withColumn("geographic_scope", F.coalesce(F.col("geographic_scope"), F.array().cast("array<string>"))))
    frozen = [c for c in REGISTRY_COLUMNS if c != "source_key" and c not in REGISTRY_UPDATED]
    out = src.groupBy("source_key").agg(
        F.min_by(F.struct(*frozen), F.col("entry_pos")).alias("_first"),
        F.max_by(F.struct(*REGISTRY_UPDATED), F.col("entry_pos")).alias("_last"))
    cols = [F.col("source_key")] + [
        F.col(f"_last.{c}").alias(c) if c in REGISTRY_UPDATED else F.col(f"_first.{c}").alias(c)
        for c in REGISTRY_COLUMNS[1:]]
    return out.select(*cols)


def community_load(stored: DataFrame, posts: DataFrame, as_of: datetime, all_ids: DataFrame | None = None) -> DataFrame:
    """Stored posts after upserting normalised posts keyed by (source_name, content_id).

    Six columns are replaced on conflict; the rest, ``sentiment`` and
    ``created_at`` included, stay as stored.  New posts get a new id and
    ``created_at = as_of``.
    """
    order = ["entry_pos", "drop_id", "item_pos"]
    incoming = posts.withColumn("created_at", F.lit(as_of).cast("timestamp_ntz"))
    batch = incoming.select(*[c for c in COMMUNITY_COLUMNS if c != "id"], *order)
    return keyed_upsert(stored.select(*COMMUNITY_COLUMNS), batch, POST_KEY, COMMUNITY_UPDATED, order, "id", all_ids)
