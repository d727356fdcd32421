"""Filter page captures by the list entries that were active when each page was fetched.

A dated entry puts a host on a category's list or takes it off.  The entries
of one host and category become validity intervals, each ending where the
next begins.  A
capture is blocked if, at its fetch time, an interval of its host or of a
parent domain says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado.llm.common import row_key, stored

# An interval is joined month by month, so a capture meets only the intervals near its time.
MONTH = "month"
# Domain levels above which an entry can apply, from the top-level domain's child down.
MIN_LEVELS = 2


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and final dot; null if there is none."""
    after = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\\]*)", 1)
    host = F.lower(F.regexp_replace(after, r"^.*@|:\d*$|\.(?=(:\d*)?$)", ""))
    return F.when(host != "", host)


def host_and_parents(host: Column) -> Column:
    """The host and each parent domain of at least two labels; the host alone if it has fewer."""
    labels = F.split(host, r"\.")
    size = F.size(labels)
    last = F.greatest(size - MIN_LEVELS, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(labels, i + 1, size), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host, category, valid_from, valid_to`` while a host is listed.

    ``entries`` has ``host, category, listed`` (false takes the host off
    that category's list) and ``changed_at``.  Of entries with the same host,
    category and time, one that lists it wins.  Entries without host or time are
    left out, as they never become active.
    """
    dated = (entries.filter("host is not null and changed_at is not null")
             .groupBy(F.lower("host").alias("host"), "category", "changed_at")
             .agg(F.max(F.coalesce("listed", F.lit(False))).alias("on")))
    following = F.lead("changed_at").over(Window.partitionBy("host", "category").orderBy("changed_at"))
    return (dated.withColumn("valid_to", following).filter("on")
            .select("host", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id", url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Verdict on every capture: ``id, url, host, fetched_at, blocked, matched_host, category``.

    An entry counts from its time on, until the next of the same host
    and category.  The most specific listed host gives ``matched_host`` and its
    smallest category.  A capture without host or fetch time isn't blocked.  Repeated
    rows are judged alike.

    Captures are first reduced to distinct hosts and months, which find their
    intervals; a busy host is one row of that join for each month.
    """
    seen = captures.select(captures[id_column].alias("id"), captures[url].alias("url"),
                           host_of(captures[url]).alias("host"), captures[fetched_at].alias("fetched_at"),
                           F.date_trunc(MONTH, captures[fetched_at]).alias("month"))
    span = seen.agg(F.max("month")).first()[0]
    if span is None:
        return seen.select("id", "url", "host", "fetched_at", F.lit(False).alias("blocked"),
                           F.lit(None).cast("string").alias("matched_host"), F.lit(None).cast("string").alias("category"))
    end = F.least(F.coalesce("valid_to", F.lit(span)), F.lit(span))
    monthly = (validity_intervals(entries).filter(F.col("valid_from") < F.lit(span) + F.expr("interval 1 month"))
               .withColumn("month", F.explode(F.sequence(
                   F.date_trunc(MONTH, "valid_from"), F.greatest(F.date_trunc(MONTH, end), F.date_trunc(MONTH, "valid_from")),
                   F.expr("interval 1 month")))))
    hosts = (seen.filter("host is not null and month is not null").select("host", "month").distinct()
             .select(F.col("host").alias("own"), "month", F.explode(host_and_parents(F.col("host"))).alias("host")))
    rules = stored(hosts.join(monthly, ["host", "month"]).select(
        F.col("own").alias("host"), "month", F.col("host").alias("matched_host"), "category", "valid_from", "valid_to"),
        "url_filters")
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    times = seen.select("host", "month", "fetched_at").distinct()
    hits = stored(times.join(rules, ["host", "month"]).filter(active).groupBy("host", "fetched_at").agg(
        F.min(F.struct(-F.length("matched_host"), "matched_host", "category")).alias("hit")), "url_filters")
    return (seen.join(hits, ["host", "fetched_at"], "left")
            .select("id", "url", "host", "fetched_at", F.col("hit").isNotNull().alias("blocked"),
                    "hit.matched_host", "hit.category"))
