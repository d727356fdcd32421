"""Listing insights: batch change detection, saved-search alerts, price per
square metre, price distributions, inventory, days on market, the map grid,
cross-portal duplicates, approximate aggregates and exports."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado.functions.numbers import PRICE_BANDS, TOP_BAND, price_band
from tejado.functions.sentiment import is_negative, is_positive, net_sentiment
from tejado.functions.text import redact_long_digits
from tejado.operators.loads import type_listings
from tejado.operators.ordering import exact_median, global_position, prefix_sum

CHANGE_COLUMNS = ("price", "listing_status", "title", "description", "legal_status")
ANY = "\u0000*"  # join key standing for a criterion left empty
# Prices at which a new price range of the saved-search key begins.
PRICE_EDGES = (1_000_000, 2_000_000, 5_000_000, 10_000_000, 20_000_000)


def listing_changes_detail(listings: DataFrame, batch: DataFrame, as_of: datetime) -> DataFrame:
    """Latest typed row per (batch, source, listing id), compared with the stored listing."""
    typed = type_listings(batch, as_of)
    last = typed.groupBy("batch_id", "source_name", "listing_id").agg(
        F.max_by(F.struct("price", "listing_status", "title", "description", "legal_status", "state",
                          "municipality", "property_type"), F.col("row_seq")).alias("b"))
    stored = listings.select("source_name", "listing_id", F.lit(True).alias("_stored"),
                             *[F.col(c).alias(f"s_{c}") for c in CHANGE_COLUMNS])
    j = last.join(stored, ["source_name", "listing_id"], "left")
    differs = F.lit(False)
    for c in CHANGE_COLUMNS:
        differs = differs | ~F.col(f"b.{c}").eqNullSafe(F.col(f"s_{c}"))
    change = F.when(F.col("_stored").isNull(), "new").when(differs, "changed").otherwise("unchanged")
    return j.select("batch_id", "source_name", "listing_id", change.alias("change"),
                    F.col("s_price").alias("price_before"), F.col("b.price").alias("price_after"),
                    F.col("b.state").alias("state"), F.col("b.municipality").alias("municipality"),
                    F.col("b.property_type").alias("property_type"))


def listing_changes(listings: DataFrame, batch: DataFrame, as_of: datetime) -> DataFrame:
    return listing_changes_detail(listings, batch, as_of).select(
        "batch_id", "source_name", "listing_id", "change", "price_before", "price_after")


def _criteria_keys(state: Column, municipality: Column, property_type: Column) -> list[Column]:
    return [F.coalesce(F.lower(c), F.lit(ANY)) for c in (state, municipality, property_type)]


def _price_range(price: Column) -> Column:
    """Number of the range that a price lies in, from 0; -1 without a price."""
    return F.when(price.isNull(), -1).otherwise(sum((price >= edge).cast("int") for edge in PRICE_EDGES))


def _expand_for_searches(rows: DataFrame) -> DataFrame:
    """Each row under every key a matching search can have: its own value or 'any' per criterion, and its price range.

    Saved searches then join on equality of four keys instead of testing
    every search against every row.
    """
    opts = [F.array(F.lower(F.col(c)), F.lit(ANY)) for c in ("state", "municipality", "property_type")]
    return (rows.withColumn("_k1", F.explode(opts[0])).withColumn("_k2", F.explode(opts[1]))
            .withColumn("_k3", F.explode(opts[2])).withColumn("_k4", _price_range(F.col("price_after"))))


def _active_searches(searches: DataFrame) -> DataFrame:
    """Searches in force, once for each price range that their bounds reach; only unbounded ones take rows without a price."""
    keys = _criteria_keys(F.col("state"), F.col("municipality"), F.col("property_type"))
    low, high = F.col("min_price"), F.col("max_price")
    first = F.when(low.isNotNull(), _price_range(low)).when(high.isNotNull(), 0).otherwise(-1)
    last = F.when(high.isNotNull(), _price_range(high)).otherwise(len(PRICE_EDGES))
    return searches.filter(F.col("deleted_at").isNull()).select(
        "search_id", "user_id", "min_price", "max_price", "price_drop_pct",
        keys[0].alias("_k1"), keys[1].alias("_k2"), keys[2].alias("_k3"), F.explode(F.sequence(first, last)).alias("_k4"))


def _price_ok(price: Column) -> Column:
    low = F.col("min_price").isNull() | (price >= F.col("min_price"))
    high = F.col("max_price").isNull() | (price <= F.col("max_price"))
    return F.coalesce(low & high, F.lit(False))


def saved_search_matches(listings: DataFrame, batch: DataFrame, searches: DataFrame, as_of: datetime) -> DataFrame:
    """Active searches matched by newly loaded listings (first batch each listing appears in)."""
    changes = listing_changes_detail(listings, batch, as_of).filter(F.col("change") == "new")
    first = changes.groupBy("source_name", "listing_id").agg(
        F.min_by(F.struct("batch_id", "price_after", "state", "municipality", "property_type"),
                 F.col("batch_id")).alias("r")).select("source_name", "listing_id", "r.*")
    j = _expand_for_searches(first).join(_active_searches(searches), ["_k1", "_k2", "_k3", "_k4"])
    return (j.filter(_price_ok(F.col("price_after")))
            .select("search_id", "user_id", "source_name", "listing_id", "batch_id"))


def price_drop_alerts(listings: DataFrame, batch: DataFrame, searches: DataFrame, as_of: datetime) -> DataFrame:
    """Active searches with a threshold, alerted on a matching listing's largest qualifying price drop."""
    changes = listing_changes_detail(listings, batch, as_of)
    drops = (changes.filter((F.col("change") == "changed") & (F.col("price_before") > 0)
                            & (F.col("price_after") < F.col("price_before")))
             .withColumn("drop_pct", ((F.col("price_before") - F.col("price_after")) / F.col("price_before")
                                      * 100).cast("double")))
    active = _active_searches(searches).filter(F.col("price_drop_pct").isNotNull())
    j = _expand_for_searches(drops).join(active, ["_k1", "_k2", "_k3", "_k4"])
    hits = j.filter(_price_ok(F.col("price_after")) & (F.col("drop_pct") >= F.col("price_drop_pct")))
    best = hits.groupBy("search_id", "user_id", "source_name", "listing_id").agg(
        F.max_by(F.struct("drop_pct", "batch_id"), F.struct(F.col("drop_pct"), -F.col("batch_id"))).alias("b"))
    return best.select("search_id", "user_id", "source_name", "listing_id", "b.batch_id", "b.drop_pct")


def _ppm2() -> Column:
    return (F.col("price") / F.col("square_meters")).cast("double")


def _with_median(stats: DataFrame, medians: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``median`` to each group's row; a NULL in a group's columns equals a NULL."""
    other = medians.select(*[F.col(c).alias(f"_m_{c}") for c in groups], "median")
    return stats.join(other, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in groups])


def price_per_m2(listings: DataFrame) -> DataFrame:
    """Exact median and mean price per square metre of MXN listings with a price and an area."""
    kept = (listings.filter((F.col("price") > 0) & (F.col("square_meters") > 0)
                            & (F.upper(F.trim(F.col("currency"))) == "MXN"))
            .select("id", "state", "municipality", _ppm2().alias("ppm2")))
    stats = kept.groupBy("state", "municipality").agg(F.count(F.lit(1)).alias("listings"),
                                                      F.avg("ppm2").alias("mean_ppm2"))
    med = exact_median(kept, ["state", "municipality"], "ppm2", "id")
    return _with_median(stats, med, ["state", "municipality"]).select(
        "state", "municipality", "listings", F.col("median").alias("median_ppm2"), "mean_ppm2")


def price_histogram(listings: DataFrame, width: float = 500_000) -> DataFrame:
    """Listings per state and fixed-width price bucket (bucket = floor(price / width))."""
    w = F.lit(Decimal(str(width)))
    bucket = F.floor(F.col("price") / w).cast("bigint")
    kept = listings.filter(F.col("price").isNotNull() & (F.col("price") >= 0))
    return (kept.groupBy("state", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("listings"))
            .select("state", "bucket", (F.col("bucket") * w).cast("decimal(18,2)").alias("bucket_low"), "listings"))


def inventory_trend(listings: DataFrame) -> DataFrame:
    """Per Monday and state: listings on the market that day and listings created that week.

    Each listing expands to the Mondays it spans (a bounded number per
    listing), so the work is one explode and one aggregate.
    """
    start, end = F.to_date("created_at"), F.to_date("last_seen_at")
    first_monday = F.next_day(F.date_sub(start, 1), "Mon")
    last_monday = F.to_date(F.date_trunc("week", end))
    mondays = F.when(first_monday <= last_monday, F.sequence(first_monday, last_monday, F.expr("INTERVAL 7 DAYS")))
    on = listings.select("state", F.explode(mondays).alias("week_start"), F.lit(1).alias("on"), F.lit(0).alias("new"))
    new = listings.select("state", F.to_date(F.date_trunc("week", F.col("created_at"))).alias("week_start"),
                          F.lit(0).alias("on"), F.lit(1).alias("new"))
    return (on.unionByName(new).groupBy("week_start", "state")
            .agg(F.sum("on").cast("bigint").alias("on_market"), F.sum("new").cast("bigint").alias("new_listings")))


def days_on_market(listings: DataFrame) -> DataFrame:
    """Median and mean days between first and last sighting per place; the median counts rows per number of days."""
    dom = F.datediff(F.to_date("last_seen_at"), F.to_date("created_at"))
    kept = listings.select("state", "municipality", "listing_status", dom.alias("dom")).filter(F.col("dom") >= 0)
    return kept.groupBy("state", "municipality").agg(
        F.count(F.lit(1)).alias("listings"), F.percentile("dom", F.lit(0.5)).alias("median_dom"),
        F.avg("dom").alias("mean_dom"),
        F.count_if(F.lower(F.trim(F.col("listing_status"))).isin("sold", "withdrawn")).alias("sold_or_withdrawn"))


def price_heatmap(listings: DataFrame, cell: float = 0.01) -> DataFrame:
    """Listings and median price per square metre on a grid of ``cell`` degrees."""
    c = F.lit(Decimal(str(cell)))
    placed = listings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                             & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    grid = placed.select("id", F.floor(F.col("latitude") / c).cast("bigint").alias("cell_lat"),
                         F.floor(F.col("longitude") / c).cast("bigint").alias("cell_lon"),
                         F.when((F.col("price") > 0) & (F.col("square_meters") > 0), _ppm2()).alias("ppm2"))
    counts = grid.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("listings"))
    med = exact_median(grid, ["cell_lat", "cell_lon"], "ppm2", "id")
    return counts.join(med, ["cell_lat", "cell_lon"], "left").select(
        "cell_lat", "cell_lon", "listings", F.col("median").alias("median_ppm2"))


def _norm_text(c: str) -> Column:
    return F.regexp_replace(F.lower(F.trim(F.col(c))), r"\s+", " ")


def cross_source_duplicates(listings: DataFrame) -> DataFrame:
    """Clusters of listings with the same place and prices within 1% of the larger.

    Within one place, linked prices form runs in price order (if a and c are
    linked, so is every price between them), so the connected components are
    the runs between gaps wider than 1%; no pairwise comparison is needed.
    The runs are found over one global order (place, price, id): each row
    meets its predecessor through an equi-join on position, and a prefix sum
    of the gap flags numbers the runs, so a place holding a large share of
    the listings is still spread over many tasks.
    """
    kept = listings.filter((F.trim(F.coalesce(F.col("address"), F.lit(""))) != "") & (F.col("price") > 0)).select(
        "id", "source_name", "price", _norm_text("address").alias("_a"), _norm_text("municipality").alias("_m"),
        _norm_text("state").alias("_s"))
    place = ["_a", "_m", "_s"]
    positioned = global_position(kept, [F.col(c) for c in place] + [F.col("price"), F.col("id")], "_pos")
    prev = positioned.select((F.col("_pos") + 1).alias("_pos"), F.col("price").alias("_pp"),
                             *[F.col(c).alias(f"_p{c}") for c in place])
    j = positioned.join(prev, "_pos", "left")
    same_place = F.lit(True)
    for c in place:
        same_place = same_place & F.col(c).eqNullSafe(F.col(f"_p{c}"))
    linked = same_place & ((F.col("price") - F.col("_pp")) * 100 <= F.col("price"))
    flagged = j.withColumn("_gap", F.when(F.coalesce(linked, F.lit(False)), 0).otherwise(1))
    runs = prefix_sum(flagged.select("id", "source_name", "_pos", "_gap"), "_pos", "_gap", "_run")
    clusters = runs.groupBy("_run").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"),
                                        F.count_distinct("source_name").alias("sources"))
    return (runs.join(clusters.filter(F.col("cluster_size") >= 2), "_run")
            .select("id", "cluster_id", "cluster_size", "sources"))


def median_price_approx(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per place; rank error at most count / accuracy (default 0.01%)."""
    kept = listings.filter(F.col("price").isNotNull())
    return kept.groupBy("state", "municipality").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", 0.5, accuracy).cast("decimal(18,2)").alias("approx_median"))


def distinct_authors_approx(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct non-empty authors per source (HyperLogLog++, 1% standard error)."""
    author = F.when(F.col("author_display_name") != "", F.col("author_display_name"))
    return posts.groupBy("source_name").agg(F.count(F.lit(1)).alias("posts"),
                                            F.approx_count_distinct(author, rsd).alias("authors_approx"))


def listing_geojson(listings: DataFrame) -> DataFrame:
    """GeoJSON point features of listings with coordinates; NULL properties are kept as null."""
    placed = listings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                             & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("longitude").cast("double"), F.col("latitude").cast("double")).alias("coordinates"))
        .alias("geometry"),
        F.struct("id", "listing_id", "source_name", F.col("price").cast("double").alias("price"), "property_type",
                 "state", "municipality").alias("properties"))
    return placed.select("id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


EXPORT_COLUMNS = ["id", "listing_id", "source_name", "title", "description", "address", "price", "state",
                  "municipality"]


def compliant_listings(listings: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Listings of sources whose registry status allows use, without contact data, long digit runs redacted."""
    allowed = (feed_sources.filter(F.lower(F.trim(F.col("status"))).isin("approved", "manual_review"))
               .select("source_name").distinct())
    kept = listings.join(F.broadcast(allowed), "source_name", "left_semi")
    return kept.select(*[redact_long_digits(F.col(c)).alias(c) if c in ("title", "description", "address") else F.col(c)
                         for c in EXPORT_COLUMNS])


def price_history(listings: DataFrame, batch: DataFrame, as_of: datetime) -> DataFrame:
    """Each listing's price at every load that holds it, with the change from the load before.

    The stored row comes first, then the batches in order.  Of several rows
    for a listing in one load the last counts, so a listing's history is
    never longer than the number of loads.
    """
    key = ["source_name", "listing_id"]
    first = listings.groupBy(*key).agg(F.max_by("price", "id").alias("price")).withColumn(
        "batch_id", F.lit(None).cast("int"))
    later = type_listings(batch, as_of).groupBy(*key, "batch_id").agg(F.max_by("price", "row_seq").alias("price"))
    order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("batch_id"))
    change = (F.col("price") - F.col("previous_price")).cast("double") / F.col("previous_price").cast("double") * 100
    return (first.unionByName(later).withColumn("seq", F.row_number().over(order))
            .withColumn("previous_price", F.lag("price").over(order))
            .select(*key, "seq", F.col("batch_id").cast("int").alias("batch_id"), "price", "previous_price",
                    F.when(F.col("previous_price") > 0, change).alias("change_pct")))


def absorption_rate(listings: DataFrame) -> DataFrame:
    """Per place and month, how many of the listings on the market were sold or withdrawn."""
    start, end = F.to_date("created_at"), F.to_date("last_seen_at")
    last_month = F.trunc(end, "month")
    months = F.when(start <= end, F.sequence(F.trunc(start, "month"), last_month, F.expr("INTERVAL 1 MONTH")))
    gone = F.coalesce(F.lower(F.trim("listing_status")).isin("sold", "withdrawn"), F.lit(False))
    spans = listings.select("state", "municipality", F.when(gone, last_month).alias("left_in"),
                            F.explode(months).alias("month"))
    return (spans.groupBy("state", "municipality", "month")
            .agg(F.count(F.lit(1)).alias("on_market"),
                 F.count_if(F.col("left_in") == F.col("month")).alias("sold_or_withdrawn"))
            .withColumn("absorption_rate", F.col("sold_or_withdrawn") / F.col("on_market")))


def municipality_geojson(listings: DataFrame) -> DataFrame:
    """Centre, number of listings and GeoJSON feature of each municipality; no geometry without located listings."""
    located = (F.col("latitude") + F.col("longitude")).isNotNull() & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    means = [F.avg(F.when(located, F.col(c).cast("double"))).alias(c) for c in ("latitude", "longitude")]
    places = listings.filter("municipality <> ''").groupBy("state", "municipality").agg(
        *means, F.count(F.lit(1)).alias("listings"))
    point = F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), F.when(F.col("latitude").isNotNull(), point).alias("geometry"),
                       F.struct("state", "municipality", "listings").alias("properties"))
    return places.withColumn("feature", F.to_json(feature, {"ignoreNullFields": "false"}))


def territory_dossier(listings: DataFrame, posts: DataFrame, as_of: date, days: int = 14) -> DataFrame:
    """Market brief of every neighbourhood: price bands, days on market, recent sentiment and housing programs.

    Days on market have few distinct values, so their exact quartiles are
    counted per value.
    """
    place = ["municipality", "colonia"]
    bands = zip(("below_2m", "from_2m", "from_5m", "from_10m", "from_20m"), [b for _, b in PRICE_BANDS] + [TOP_BAND])
    dom = F.datediff(F.to_date("last_seen_at"), F.to_date("created_at"))
    market = listings.filter("municipality <> '' and colonia <> ''").groupBy(*place).agg(
        F.count(F.lit(1)).alias("listings"),
        *[F.count_if(price_band(F.col("price")) == label).alias(name) for name, label in bands],
        F.percentile(F.when(dom >= 0, dom), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("dom"))
    day, last = F.to_date("published_at"), F.lit(as_of).cast("date")
    recent = posts.filter((day > F.date_sub(last, days)) & (day <= last)).withColumnRenamed("neighborhood", "colonia")
    mood = recent.groupBy(*place).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(is_positive(F.col("sentiment"))).alias("positive"),
        F.count_if(is_negative(F.col("sentiment"))).alias("negative"))
    programs = (recent.select(*place, F.explode("housing_program_references").alias("program")).filter("program <> ''")
                .groupBy(*place).agg(F.array_sort(F.collect_set("program")).alias("programs")))
    return (market.join(mood, place, "left").join(programs, place, "left").select(
        *place, "listings", "below_2m", "from_2m", "from_5m", "from_10m", "from_20m",
        F.col("dom")[0].alias("dom_q1"), F.col("dom")[1].alias("dom_median"), F.col("dom")[2].alias("dom_q3"),
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        net_sentiment(F.col("positive"), F.col("negative"), F.col("posts")).alias("net_sentiment"),
        F.coalesce("programs", F.array().cast("array<string>")).alias("programs")))


def property_of_listing(listings: DataFrame) -> DataFrame:
    """``id, property_id`` of every listing: the smallest id of its duplicates across portals, or its own."""
    clusters = cross_source_duplicates(listings).select("id", "cluster_id")
    return listings.select("id").distinct().join(clusters, "id", "left").select(
        "id", F.coalesce("cluster_id", "id").alias("property_id"))


def unique_properties(listings: DataFrame, properties: DataFrame) -> DataFrame:
    """One record for each property, merged from its listings on all portals.

    ``properties`` maps listing ids to property ids.  Price and status come
    from the listing seen last; the lowest price is the least one above 0.
    """
    current = F.max_by(F.struct("id", "price", "listing_status"), F.struct("last_seen_at", "id"))
    return listings.join(properties, "id").groupBy("property_id").agg(
        F.count(F.lit(1)).alias("listings"), F.array_sort(F.collect_set("source_name")).alias("sources"),
        current.alias("_now"), F.min(F.when(F.col("price") > 0, F.col("price"))).alias("lowest_price"),
        F.min("created_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at")).select(
        "property_id", "listings", "sources", F.col("_now.id").alias("current_id"), "_now.price", "_now.listing_status",
        "lowest_price", "first_seen_at", "last_seen_at")
