"""Trends over community posts: daily sentiment, topic mentions and growth,
intents and concerns, place trends and insight signals.

A topic is a distinct non-empty element of a post's ``extracted_keywords``.
Periods end at ``as_of``: the current one holds the ``days`` days up to it,
the previous one the equal span before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejado.functions.sentiment import is_negative, is_positive, net_sentiment, topics
from tejado.operators.filters import period_filter
from tejado.operators.ordering import global_position, rank_within

DEFAULT_DAY = date(2026, 12, 31)
# transaction_context values (trimmed, lower-cased) and the intent they mean.
INTENTS = {"buying": "buying", "compra": "buying", "selling": "selling", "venta": "selling",
           "renting": "renting", "renta": "renting"}
PIVOT_TOPICS = ("renta", "agua", "seguridad")
# What residents' feelings are reported on, and the topics that tell of it.
ASPECTS = {"safety": ("seguridad",), "amenities": ("amenidades", "servicios", "escuelas", "transporte"),
           "development": ("preventa", "desarrolladora"), "gentrification": ("plusvalía",)}


def _day(col="published_at"):
    return F.to_date(F.col(col))


def _periods(as_of: date, days: int):
    d = _day()
    end = F.lit(as_of).cast("date")
    current = (d > F.date_sub(end, days)) & (d <= end)
    previous = (d > F.date_sub(end, 2 * days)) & (d <= F.date_sub(end, days))
    return F.coalesce(current, F.lit(False)), F.coalesce(previous, F.lit(False))


def sentiment_daily(posts: DataFrame, as_of: date = DEFAULT_DAY, days: int = 30) -> DataFrame:
    """Per publication day in the period: rows and the share of each sentiment class."""
    if days not in (7, 30, 90):
        raise ValueError("days must be 7, 30 or 90")
    kept = posts.filter(period_filter(F.col("published_at"), as_of, days))
    g = kept.groupBy(_day().alias("date")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(is_positive(F.col("sentiment"))).alias("p"),
        F.count_if(is_negative(F.col("sentiment"))).alias("g"))
    n = F.col("posts").cast("double")
    return g.select("date", "posts", (F.col("p") / n * 100).alias("positive"),
                    ((F.col("posts") - F.col("p") - F.col("g")) / n * 100).alias("neutral"),
                    (F.col("g") / n * 100).alias("negative")).orderBy("date")


def post_topics(posts: DataFrame) -> DataFrame:
    """One row per (post, topic)."""
    return posts.select("*", F.explode(topics(F.col("extracted_keywords"))).alias("topic"))


def topic_evolution(posts: DataFrame, as_of: date = DEFAULT_DAY, days: int = 90) -> DataFrame:
    """Rows per (publication day, topic) in the period; partial aggregation before the shuffle."""
    kept = posts.filter(period_filter(F.col("published_at"), as_of, days))
    return (post_topics(kept.select("published_at", "extracted_keywords"))
            .groupBy(_day().alias("date"), "topic").agg(F.count(F.lit(1)).alias("mentions")))


def topic_pivot(posts: DataFrame, as_of: date = DEFAULT_DAY, days: int = 90, chosen=PIVOT_TOPICS) -> DataFrame:
    """Daily mentions of the chosen topics side by side; a topic without mentions that day is NULL."""
    evo = topic_evolution(posts, as_of, days).filter(F.col("topic").isin(*chosen))
    wide = evo.groupBy("date").pivot("topic", list(chosen)).agg(F.sum("mentions"))
    return wide.select("date", *[F.col(t).cast("bigint").alias(t) for t in chosen]).orderBy("date")


def topic_trends(posts: DataFrame, as_of: date = DEFAULT_DAY, days: int = 7) -> DataFrame:
    """Mentions per topic now and in the previous period, growth and direction, in one aggregate."""
    current, previous = _periods(as_of, days)
    kept = posts.select("published_at", "extracted_keywords").filter(current | previous)
    cur, prev = _periods(as_of, days)
    g = post_topics(kept).groupBy("topic").agg(F.count_if(cur).alias("mentions"),
                                               F.count_if(prev).alias("previous_mentions"))
    growth = F.try_divide((F.col("mentions") - F.col("previous_mentions")).cast("double"),
                          F.col("previous_mentions").cast("double")) * 100
    direction = (F.when(F.col("previous_mentions") == 0, "new").when(F.col("growth_percent") > 0, "up")
                 .when(F.col("growth_percent") < 0, "down").otherwise("stable"))
    return (g.withColumn("growth_percent", F.when(F.col("previous_mentions") > 0, growth))
            .withColumn("trend_direction", direction))


def intent_of(context):
    key = F.lower(F.trim(context))
    expr = F.lit("DISCUSSION")
    for text, intent in INTENTS.items():
        expr = F.when(key == text, F.lit(intent)).otherwise(expr)
    return expr


def intent_concerns(posts: DataFrame) -> DataFrame:
    """Rows per (intent, topic) over all posts."""
    p = posts.select(intent_of(F.col("transaction_context")).alias("intent"), "extracted_keywords")
    return post_topics(p).groupBy("intent", "topic").agg(F.count(F.lit(1)).alias("count"))


def concern_share(posts: DataFrame) -> DataFrame:
    """Each concern's percentage of its intent's total; the totals are one row for each of the few intents."""
    c = intent_concerns(posts)
    totals = c.groupBy("intent").agg(F.sum("count").alias("total"))
    return c.join(F.broadcast(totals), "intent").select(
        "intent", F.col("topic").alias("concern"), "count", (F.col("count") / F.col("total") * 100).alias("percentage"))


def concerns_by_intent(posts: DataFrame) -> DataFrame:
    """Concerns ranked by count within buying, selling and renting."""
    c = intent_concerns(posts).filter(F.col("intent").isin("buying", "selling", "renting"))
    ranked = rank_within(c, ["intent"], [F.desc("count"), F.asc("topic")])
    return ranked.select("intent", F.col("rank").cast("int").alias("rank"), F.col("topic").alias("concern"), "count")


def _place(col="municipality"):
    m = F.col(col)
    return m.isNotNull() & (m != "") & (m != "all")


def location_trends(posts: DataFrame, listings: DataFrame, as_of: date = DEFAULT_DAY, days: int = 7) -> DataFrame:
    """Per municipality: mentions now and before, growth, current net sentiment, mean listing position."""
    cur, prev = _periods(as_of, days)
    kept = posts.filter(_place() & (cur | prev))
    cur, prev = _periods(as_of, days)
    g = kept.groupBy("municipality").agg(
        F.count_if(cur).alias("mentions"), F.count_if(prev).alias("previous_mentions"),
        F.count_if(cur & is_positive(F.col("sentiment"))).alias("_p"),
        F.count_if(cur & is_negative(F.col("sentiment"))).alias("_n"))
    coords = listings.groupBy("municipality").agg(
        F.avg(F.when(F.col("latitude") != 0, F.col("latitude").cast("double"))).alias("latitude"),
        F.avg(F.when(F.col("longitude") != 0, F.col("longitude").cast("double"))).alias("longitude"))
    trend = F.when(F.col("previous_mentions") > 0,
                   (F.col("mentions") - F.col("previous_mentions")) / F.col("previous_mentions") * 100)
    sentiment = F.when(F.col("mentions") > 0, net_sentiment(F.col("_p"), F.col("_n"), F.col("mentions")))
    return (g.join(coords, "municipality", "left")
            .select(F.col("municipality").alias("neighborhood"), "mentions", "previous_mentions",
                    trend.cast("double").alias("trend_percent"), sentiment.alias("sentiment"),
                    "latitude", "longitude"))


def location_ranking(posts: DataFrame, listings: DataFrame, as_of: date = DEFAULT_DAY, days: int = 7,
                     metric: str = "mentions") -> DataFrame:
    """Places ranked by mentions or by growth (NULL last), ties by name."""
    if metric not in ("mentions", "growth"):
        raise ValueError("metric must be mentions or growth")
    t = location_trends(posts, listings, as_of, days)
    key = F.desc("mentions") if metric == "mentions" else F.desc_nulls_last("trend_percent")
    ranked = global_position(t, [key, F.asc("neighborhood")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "neighborhood", "mentions", "trend_percent")


def insight_signals(posts: DataFrame, as_of: date = DEFAULT_DAY, days: int = 7) -> DataFrame:
    """The numbers behind the three insight cards; a card with no candidate has no row."""
    trend = (topic_trends(posts, as_of, days).filter(F.col("growth_percent").isNotNull())
             .orderBy(F.desc("growth_percent"), F.desc("mentions"), F.asc("topic")).limit(1)
             .select(F.lit("trend").alias("type"), F.col("topic").alias("subject"),
                     F.col("growth_percent").cast("double").alias("metric")))
    cur, prev = _periods(as_of, days)
    pos = is_positive(F.col("sentiment"))
    places = posts.filter(_place() & (cur | prev))
    cur, prev = _periods(as_of, days)
    g = places.groupBy("municipality").agg(
        F.count_if(cur).alias("c"), F.count_if(prev).alias("p"),
        F.count_if(cur & pos).alias("cp"), F.count_if(prev & pos).alias("pp"))
    change = F.col("cp") / F.col("c") * 100 - F.col("pp") / F.col("p") * 100
    location = (g.filter((F.col("c") > 0) & (F.col("p") > 0)).withColumn("change", change)
                .orderBy(F.desc(F.abs("change")), F.asc("municipality")).limit(1)
                .select(F.lit("sentiment_shift").alias("type"), F.col("municipality").alias("subject"),
                        F.col("change").cast("double").alias("metric")))
    threads = posts.filter(F.col("comment_id") == "").filter(F.coalesce(F.col("discussion_id"), F.lit("")) != "")
    answered = posts.filter(F.coalesce(F.col("comment_id"), F.lit("")) != "").select("discussion_id").distinct()
    open_threads = threads.join(answered, "discussion_id", "left_anti")
    gap = (post_topics(open_threads.select("extracted_keywords")).groupBy("topic")
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("topic")).limit(1)
           .select(F.lit("content_gap").alias("type"), F.col("topic").alias("subject"), F.col("n").cast("double").alias("metric")))
    return trend.unionByName(location).unionByName(gap)


def neighborhood_profiles(posts: DataFrame, as_of: date = DEFAULT_DAY, aspects: dict[str, tuple] = ASPECTS,
                          days: int = 30) -> DataFrame:
    """What residents of each neighbourhood feel about safety, amenities, development and gentrification.

    A post concerns an aspect if one of its keywords names a topic of the
    aspect, letter case and accents aside.  Each aspect has the net sentiment
    of its recent posts, or NULL where there are none.
    """
    day, last = _day(), F.lit(as_of).cast("date")
    recent = posts.filter((day > F.date_sub(last, days)) & (day <= last)
                          & ~F.col("municipality").isin("", "all") & ~F.col("neighborhood").isin("", "all"))

    def concerns(topics_: tuple):
        return F.exists("extracted_keywords", lambda k: F.coalesce(
            F.collate(k, "UNICODE_CI_AI").isin([F.collate(F.lit(t), "UNICODE_CI_AI") for t in topics_]), F.lit(False)))

    marked = recent.select("municipality", "neighborhood", "sentiment", *[
        F.coalesce(concerns(topics_), F.lit(False)).alias(name) for name, topics_ in aspects.items()])
    return marked.groupBy("municipality", "neighborhood").agg(F.count(F.lit(1)).alias("posts"), *[
        net_sentiment(F.count_if(F.col(name) & is_positive(F.col("sentiment"))),
                      F.count_if(F.col(name) & is_negative(F.col("sentiment"))), F.count_if(name)).alias(name)
        for name in aspects])
