"""Community analytics over stored posts and comments: headline numbers,
shares, top questions and places, discussion records and pages."""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.functions.sentiment import is_negative, is_positive, net_sentiment
from tejado.functions.text import first_filled
from tejado.operators.ordering import rank_small

# Display labels of the intent codes.
INTENT_LABELS = {"BUYING_INTENT": "Compra", "SELLING_INTENT": "Venta", "RENTING_INTENT": "Renta",
                 "DISCUSSION": "Discusión"}


def community_quick_stats(posts: DataFrame) -> DataFrame:
    """Row count, distinct sources, distinct places, net sentiment (one decimal, half even) and its label."""
    muni = F.col("municipality")
    agg = posts.agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_distinct("source_name").alias("sources"),
        F.count_distinct(F.when(muni != "", muni)).alias("topics"),
        F.count_if(is_positive(F.col("sentiment"))).alias("_pos"),
        F.count_if(is_negative(F.col("sentiment"))).alias("_neg"))
    net = F.coalesce(F.bround(net_sentiment(F.col("_pos"), F.col("_neg"), F.col("questions")), 1), F.lit(0.0))
    return agg.select("questions", "sources", "topics", net.alias("net_sentiment"),
                      F.when(net > 0, "positive").otherwise("neutral").alias("sentiment_label"))


def sentiment_mix(posts: DataFrame, as_of: date) -> DataFrame:
    """Positive, neutral and negative shares of all posts as one row dated ``as_of``; none if empty."""
    agg = posts.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_positive(F.col("sentiment"))).alias("p"),
                    F.count_if(is_negative(F.col("sentiment"))).alias("g"))
    n = F.col("n").cast("double")
    pos, neg = F.col("p") / n * 100, F.col("g") / n * 100
    neu = (F.col("n") - F.col("p") - F.col("g")) / n * 100
    return agg.filter(F.col("n") > 0).select(F.lit(as_of).cast("date").alias("date"), pos.alias("positive"),
                                             neu.alias("neutral"), neg.alias("negative"),
                                             (pos + neu + neg).alias("total"))


def _question(title):
    return F.coalesce(first_filled(title), F.lit("Untitled discussion"))


def trending_questions(posts: DataFrame, k: int = 5) -> DataFrame:
    """The k most repeated exact titles (blank as 'Untitled discussion'), ids q-1..q-k."""
    counts = posts.groupBy(_question(F.col("title")).alias("question")).agg(F.count(F.lit(1)).alias("mentions"))
    top = counts.orderBy(F.desc("mentions"), F.asc("question")).limit(k)
    ranked = rank_small(top, [F.desc("mentions"), F.asc("question")], "_r")
    return ranked.select(F.concat(F.lit("q-"), F.col("_r").cast("string")).alias("id"), "question", "mentions",
                         F.lit("stable").alias("trend"))


def location_activity(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k municipalities (NULL left out) with most rows, ranked."""
    counts = (posts.filter(F.col("municipality").isNotNull()).groupBy("municipality")
              .agg(F.count(F.lit(1)).alias("mentions")))
    top = counts.orderBy(F.desc("mentions"), F.asc("municipality")).limit(k)
    ranked = rank_small(top, [F.desc("mentions"), F.asc("municipality")])
    return ranked.select("rank", F.col("municipality").alias("neighborhood"), "mentions",
                         F.col("mentions").alias("discussion_count"))


def source_share(posts: DataFrame) -> DataFrame:
    """Rows per source (blank as 'Unknown') and their share of all rows."""
    src = F.coalesce(first_filled(F.col("source_name")), F.lit("Unknown"))
    counts = posts.groupBy(src.alias("source")).agg(F.count(F.lit(1)).alias("discussion_count"))
    total = posts.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("source", "discussion_count", F.col("discussion_count").alias("questions"),
                    (F.col("discussion_count") / F.col("_total") * 100).alias("percentage"),
                    F.lit("stable").alias("trend")))


def _published_text(ts):
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(F.to_timestamp(ts)) % 1_000_000
    return F.when(ts.isNull(), F.lit("Unknown")).when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.date_format(ts, "SSSSSS")))


def discussion_records(posts: DataFrame) -> DataFrame:
    """Discussion records plus the publication timestamp used for ordering."""
    return posts.select(
        F.col("content_id").alias("id"),
        F.coalesce(first_filled(F.col("source_name")), F.lit("Unknown")).alias("source"),
        F.coalesce(first_filled(F.col("municipality"), F.col("state")), F.lit("Mexico")).alias("location"),
        _published_text(F.col("published_at")).alias("published_at"),
        F.lit("DISCUSSION").alias("intent"),
        _question(F.col("title")).alias("question"),
        F.coalesce(first_filled(F.col("content")), F.lit("No summary available.")).alias("summary"),
        F.lit("").alias("key_points"),
        F.coalesce(first_filled(F.col("sentiment")), F.lit("Neutral")).alias("sentiment"),
        F.lit(0).alias("engagement"),
        F.coalesce(F.col("source_url"), F.lit("")).alias("url"),
        F.col("published_at").alias("_published"))


DISCUSSION_COLUMNS = ["id", "source", "location", "published_at", "intent", "question", "summary", "key_points",
                      "sentiment", "engagement", "url"]


def discussion_view(posts: DataFrame) -> DataFrame:
    return discussion_records(posts).select(*DISCUSSION_COLUMNS)


def discussion_facets(posts: DataFrame) -> DataFrame:
    """Distinct non-empty locations and sources, and intent labels, in byte order per facet."""
    d = discussion_view(posts)
    label = F.col("intent")
    for code, text in INTENT_LABELS.items():
        label = F.when(F.col("intent") == code, F.lit(text)).otherwise(label)
    pairs = F.array(F.struct(F.lit("location").alias("facet"), F.col("location").alias("value")),
                    F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
                    F.struct(F.lit("intent").alias("facet"), label.alias("value")))
    return (d.select(F.explode(pairs).alias("p")).select("p.facet", "p.value")
            .filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct().orderBy("facet", "value"))


def executive_summary(posts: DataFrame, as_of: datetime, filters: dict[str, str] | None = None) -> DataFrame:
    """Seven metric/value rows heading the report; the filter texts are driver-side parameters."""
    filters = filters or {}
    stats = community_quick_stats(posts)
    sentiment = F.format_string("%+.1f%% %s", F.col("net_sentiment"), F.col("sentiment_label"))
    rows = [
        ("Export date", F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%S"))),
        ("Date range", F.lit(filters.get("date_range", "Current view"))),
        ("Applied filters", F.lit(json.dumps(filters, ensure_ascii=False))),
        ("Questions", F.col("questions").cast("string")),
        ("Sources", F.col("sources").cast("string")),
        ("Topics", F.col("topics").cast("string")),
        ("Sentiment", sentiment),
    ]
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("metric"), v.alias("value"))
                      for i, (m, v) in enumerate(rows)])
    return stats.select(F.explode(pairs).alias("r")).select("r.i", "r.metric", "r.value").orderBy("i").drop("i")


def filter_discussions(d: DataFrame, location: str | None = None, source: str | None = None,
                       sentiment: str | None = None, intent: str | None = None, search: str | None = None) -> DataFrame:
    """Discussion records that meet every given filter; an intent may be its code or its label."""
    for column, value in (("location", location), ("source", source), ("sentiment", sentiment)):
        if value is not None:
            d = d.filter(F.col(column) == value)
    if intent is not None:
        codes = {v: k for k, v in INTENT_LABELS.items()}
        d = d.filter(F.col("intent") == codes.get(intent, intent))
    needle = (search or "").strip().lower()
    if needle:
        d = d.filter(F.lower(F.concat(F.col("question"), F.lit(" "), F.col("summary"))).contains(F.lit(needle)))
    return d


def discussion_page(posts: DataFrame, location: str | None = None, source: str | None = None,
                    sentiment: str | None = None, intent: str | None = None, search: str | None = None,
                    sort: str = "recency", page: int = 1, page_size: int = 5) -> DataFrame:
    """One page of filtered, searched and sorted discussion records with their global position."""
    if sort not in ("recency", "engagement", "location"):
        raise ValueError("sort must be recency, engagement or location")
    if not isinstance(page, int) or page < 1:
        raise ValueError("page must be a whole number of at least 1")
    d = discussion_records(posts)
    d = filter_discussions(d, location, source, sentiment, intent, search)
    recency = [F.desc_nulls_last("_published"), F.asc("id"), F.asc("source")]
    lead = {"recency": [], "engagement": [F.desc("engagement")], "location": [F.asc("location")]}[sort]
    order = lead + recency
    start = (page - 1) * page_size
    cut = d.orderBy(*order)
    cut = (cut.offset(start) if start else cut).limit(page_size)
    ranked = rank_small(cut, order, "_r")
    return ranked.select((F.col("_r") + start).cast("int").alias("position"), "id", "source", "location",
                         "question", "sentiment")


def latest_content(posts: DataFrame, n: int = 1000) -> DataFrame:
    """The newest n rows (NULL times last, then id descending), numbered."""
    order = [F.desc_nulls_last("published_at"), F.desc("id")]
    top = posts.select("id", "content_id", "source_name", "published_at").orderBy(*order).limit(n)
    ranked = rank_small(top, order, "position")
    return ranked.select("position", "id", "content_id", "source_name", "published_at")


def discussion_threads(posts: DataFrame) -> DataFrame:
    """Replies, participants, time to the first answer and last activity of every thread.

    Rows with an empty comment id start a thread.  A comment belongs to the
    starter of its source with its discussion id, or else to the one whose
    address is its parent address; of several, to the one with the smallest
    id.  Comments without a starter are left out.
    """
    starts = F.coalesce(F.col("comment_id") == "", F.lit(False))
    starters, comments = posts.filter(starts), posts.filter(~starts)
    opened = F.min(F.struct("id", "published_at"))
    by_discussion = starters.filter("discussion_id <> ''").groupBy("source_name", "discussion_id").agg(opened.alias("_same"))
    by_address = starters.filter("source_url <> ''").groupBy(
        "source_name", F.col("source_url").alias("parent_url")).agg(opened.alias("_parent"))
    placed = (comments.join(by_discussion, ["source_name", "discussion_id"], "left")
              .join(by_address, ["source_name", "parent_url"], "left")
              .withColumn("_start", F.coalesce("_same", "_parent")).filter("_start is not null"))
    facts = ["author_display_name", "published_at"]
    rows = placed.select(F.col("_start.id").alias("id"), "source_name", *facts, F.lit(True).alias("_reply"),
                         F.when(F.col("published_at") >= F.col("_start.published_at"),
                                F.col("published_at") - F.col("_start.published_at")).alias("_wait")).unionByName(
        starters.select("id", "source_name", *facts, F.lit(False).alias("_reply")), allowMissingColumns=True)
    threads = rows.groupBy("id").agg(
        F.any_value("source_name").alias("source_name"), F.count_if("_reply").alias("replies"),
        F.count_distinct(F.when(F.col("author_display_name") != "", F.col("author_display_name"))).alias("participants"),
        F.min("_wait").alias("_wait"), F.max("published_at").alias("last_activity_at"))
    seconds = F.col("_wait").cast("interval second").cast("decimal(18,6)").cast("double")
    return threads.select("id", "source_name", "replies", "participants", (seconds / 3600).alias("first_reply_hours"),
                          "last_activity_at")
