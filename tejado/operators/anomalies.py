"""Weeks in which a municipality departs from its recent course."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejado.functions.sentiment import is_negative, is_positive, net_sentiment
from tejado.operators.ordering import exact_median

BASELINE_WEEKS = 12
LEAST_WEEKS = 8
LIMIT = 2  # sample standard deviations


def _weekly(df: DataFrame, time: str, as_of: date) -> DataFrame:
    """Rows of named municipalities with the Monday of their week, for weeks that are over by ``as_of``."""
    week = F.trunc(F.to_date(time), "week")
    return (df.filter("municipality not in ('', 'all')").withColumn("week_start", week)
            .filter(F.date_add("week_start", 6) <= F.lit(as_of).cast("date")))


def weekly_metrics(listings: DataFrame, posts: DataFrame, as_of: date) -> DataFrame:
    """``metric, municipality, week_start, value``: listing volume, median price and net sentiment of each week.

    A week without new listings has volume 0 once the municipality has had
    its first one.  Price and sentiment exist only in weeks that have some.
    """
    place = ["municipality", "week_start"]
    added = _weekly(listings, "created_at", as_of)
    last = F.date_sub(F.trunc(F.date_add(F.lit(as_of).cast("date"), 1), "week"), 7)
    calendar = added.groupBy("municipality").agg(F.min("week_start").alias("first")).select(
        "municipality", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week_start"))
    volume = calendar.join(added.groupBy(*place).count(), place, "left").select(
        *place, F.coalesce("count", F.lit(0)).cast("double").alias("value"))
    price = exact_median(added.filter("price > 0"), place, "price", "id").withColumnRenamed("median", "value")
    sentiment = _weekly(posts, "published_at", as_of).groupBy(*place).agg(net_sentiment(
        F.count_if(is_positive(F.col("sentiment"))), F.count_if(is_negative(F.col("sentiment"))),
        F.count(F.lit(1))).alias("value"))
    named = [df.select(F.lit(name).alias("metric"), *place, "value")
             for name, df in (("volume", volume), ("price", price), ("sentiment", sentiment))]
    return named[0].union(named[1]).union(named[2])


def market_anomalies(listings: DataFrame, posts: DataFrame, as_of: date) -> DataFrame:
    """Weeks whose listing volume, median price or net sentiment lies over two deviations from the weeks before.

    Each week is held against the same metric in the twelve weeks before it.
    Fewer than eight values there, or values that are all equal, say nothing
    about what is usual, so such a week is never reported.
    """
    number = F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7
    before = Window.partitionBy("metric", "municipality").orderBy("_week").rangeBetween(-BASELINE_WEEKS, -1)
    held = weekly_metrics(listings, posts, as_of).withColumn("_week", number.cast("int")).select(
        "metric", "municipality", "week_start", "value", F.avg("value").over(before).alias("baseline_mean"),
        F.stddev_samp("value").over(before).alias("_spread"), F.count("value").over(before).alias("_weeks"),
        (F.min("value").over(before) < F.max("value").over(before)).alias("_varied"))
    return (held.filter((F.col("_weeks") >= LEAST_WEEKS) & F.col("_varied"))
            .withColumn("deviations", (F.col("value") - F.col("baseline_mean")) / F.col("_spread"))
            .filter(F.abs("deviations") > LIMIT)
            .select("metric", "municipality", "week_start", "value", "baseline_mean", "deviations"))
