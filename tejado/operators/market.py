"""Market analytics over stored listings: price statistics, bands, facets,
the priority score and the paged listing view."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejado.functions.fold import fold_ascii
from tejado.functions.numbers import half_up_ratio, mean_half_up, price_band
from tejado.functions.text import slug_ascii
from tejado.operators.filters import legal_review, listing_filter, market_filter
from tejado.operators.ordering import exact_median_overall

LISTING_DETAIL_COLUMNS = [
    "id", "listing_id", "source_name", "source_url", "title", "description", "price", "currency",
    "property_type", "bedrooms", "bathrooms", "parking_spaces", "square_meters", "lot_meters", "state",
    "municipality", "colonia", "address", "latitude", "longitude", "listing_status", "broker_name",
    "broker_phone", "legal_status",
]

FACET_COLUMNS = ("state", "property_type", "source_name")

# Source weights of the priority score, by lower-cased source name with spaces as '_'.
SOURCE_WEIGHTS = {
    "public_registry_mx": 22, "mercado_libre_inmuebles": 18, "propiedades.com": 18, "icasas.mx": 15,
    "vibe_anuncios": 12, "mitula_mexico": 10, "casas_y_terrenos": 8, "lamudi_mexico": 6,
    "vive_anuncios": 5,
}
DEFAULT_SOURCE_WEIGHT = 10
# Listing statuses worth 15 points (else 5) and legal statuses worth 10 (else 0).
OPEN_STATUSES = ("nuevo", "new", "active", "available", "disponible")
CLEAR_LEGAL = ("libre", "clear", "sin gravamen", "sin carga")


def price_stats() -> list:
    """total_listings (all rows), exact half-up mean in cents, least and greatest price."""
    return [
        F.count(F.lit(1)).alias("total_listings"),
        mean_half_up(F.col("price")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def source_summary(listings: DataFrame) -> DataFrame:
    """Price statistics per exact source name; count descending, then name in byte order."""
    return (listings.groupBy("source_name").agg(*price_stats())
            .orderBy(F.desc("total_listings"), F.asc("source_name")))


def city_metrics(listings: DataFrame, state: str | None = None, min_price: float | None = None,
                 max_price: float | None = None) -> DataFrame:
    """Price statistics per (state, municipality) after the market filter."""
    kept = market_filter(listings, state, min_price, max_price)
    return (kept.groupBy("state", "municipality").agg(*price_stats())
            .orderBy(F.desc("total_listings"), "state", "municipality"))


def property_type_metrics(listings: DataFrame, state: str | None = None, min_price: float | None = None,
                          max_price: float | None = None) -> DataFrame:
    """Price statistics per exact property type after the market filter."""
    kept = market_filter(listings, state, min_price, max_price)
    return (kept.groupBy("property_type").agg(*price_stats())
            .orderBy(F.desc("total_listings"), "property_type"))


def state_price_band_metrics(listings: DataFrame, state: str | None = None, min_price: float | None = None,
                             max_price: float | None = None) -> DataFrame:
    """Price statistics per (state, price band) after the market filter, sorted by state and band text."""
    kept = market_filter(listings, state, min_price, max_price)
    return (kept.withColumn("price_band", price_band(F.col("price")))
            .groupBy("state", "price_band").agg(*price_stats())
            .orderBy("state", "price_band"))


def listing_summary(listings: DataFrame, state: str | None = None, property_type: str | None = None,
                    source_name: str | None = None, min_price: float | None = None,
                    max_price: float | None = None) -> DataFrame:
    """Kept rows, rows needing legal review and the exact interpolated median price."""
    kept = listing_filter(listings, state, property_type, source_name, min_price, max_price)
    counts = kept.agg(F.count(F.lit(1)).alias("total_count"),
                      F.count_if(legal_review(F.col("legal_status"))).alias("legal_review_count"))
    return counts.crossJoin(F.broadcast(exact_median_overall(kept, "price"))).select(
        "total_count", "legal_review_count", F.col("median").alias("median_price"))


def listing_facets(listings: DataFrame, columns=FACET_COLUMNS) -> DataFrame:
    """Distinct non-NULL values of each facet column, in byte order; one scan for all facets."""
    bad = [c for c in columns if c not in FACET_COLUMNS]
    if bad:
        raise ValueError(f"unsupported facet column(s): {bad}")
    pairs = F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in columns])
    return (listings.select(F.explode(pairs).alias("p")).select("p.facet", "p.value")
            .filter(F.col("value").isNotNull()).distinct().orderBy("facet", "value"))


def listing_mix(listings: DataFrame) -> DataFrame:
    """Count and unrounded mean price by source and by type, in one grouping-sets aggregate."""
    grouped = (listings.groupingSets([["source_name"], ["property_type"]], "source_name", "property_type")
               .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("listings"),
                    F.avg(F.col("price").cast("double")).alias("avg_price")))
    return (grouped.select(
                F.when(F.col("gid") == 1, "source_name").otherwise("property_type").alias("dimension"),
                F.when(F.col("gid") == 1, F.col("source_name")).otherwise(F.col("property_type")).alias("value"),
                "listings", "avg_price")
            .orderBy("dimension", F.desc("listings"), F.asc_nulls_first("value")))


def _source_weight(source_name):
    key = F.replace(F.lower(source_name), F.lit(" "), F.lit("_"))
    expr = F.lit(DEFAULT_SOURCE_WEIGHT)
    for name, weight in SOURCE_WEIGHTS.items():
        expr = F.when(key == name, F.lit(weight)).otherwise(expr)
    return expr


def priority_score(listings: DataFrame, state: str | None = None, property_type: str | None = None,
                   source_name: str | None = None, min_price: float | None = None,
                   max_price: float | None = None, keep_columns: bool = False) -> DataFrame:
    """Experimental, unvalidated priority score of each kept listing (15..99).

    The score is round_half_up(sum_of_parts * 99 / 142), evaluated exactly:
    with s and n the sum and count of kept prices (mean m = s / n), the price
    part 55 + 35 * max(0, 1 - |p - m| / m) is (55 s + 35 max(0, s - |p n - s|)) / s,
    so the whole score is one integer ratio.  The one-row aggregate is joined
    by broadcast; it does not grow with the data.
    """
    kept = listing_filter(listings, state, property_type, source_name, min_price, max_price)
    totals = kept.agg(F.sum("price").alias("_s"), F.count("price").alias("_n"))
    scored = kept.crossJoin(F.broadcast(totals))
    s, n, p = F.col("_s"), F.col("_n").cast("decimal(20,0)"), F.col("price")
    rest = (_source_weight(F.col("source_name"))
            + F.when(F.lower(F.col("listing_status")).isin(*OPEN_STATUSES), 15).otherwise(5)
            + F.when(F.lower(F.col("legal_status")).isin(*CLEAR_LEGAL), 10).otherwise(0)
            + F.when(F.trim(F.coalesce(F.col("state"), F.lit(""))) != "", 5).otherwise(0))
    flat = s.isNull() | (s <= 0) | p.isNull()
    close = F.greatest(s - F.abs(p * n - s), F.lit(Decimal("0")))
    num = F.when(flat, (rest + 50).cast("decimal(38,2)") * 99).otherwise(((rest + 55) * s + close * 35) * 99)
    den = F.when(flat, F.lit(Decimal("142"))).otherwise(s * 142)
    score = F.least(F.lit(99), F.greatest(F.lit(15), half_up_ratio(num, den))).cast("int")
    out = scored.withColumn("score", score).drop("_s", "_n")
    return out if keep_columns else out.select("id", "score")


def priority_top5(listings: DataFrame, **filters) -> DataFrame:
    """The five best scores (price ascending, NULL last, then id), ranked, with the best score on each row.

    The rank and maximum are taken after the top-k cut, so the window sees
    five rows, never the whole input.
    """
    scored = priority_score(listings, keep_columns=True, **filters)
    top = scored.orderBy(F.desc("score"), F.asc_nulls_last("price"), F.asc("id")).limit(5)
    w = Window.orderBy(F.desc("score"), F.asc_nulls_last("price"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "score", "price",
                      F.max("score").over(Window.partitionBy()).alias("max_score"))


def listing_page(listings: DataFrame, state: str | None = None, property_type: str | None = None,
                 source_name: str | None = None, min_price: float | None = None,
                 max_price: float | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of kept listings, price descending (NULL last) then id, with each price band."""
    if not isinstance(limit, int) or isinstance(limit, bool) or limit < 1:
        raise ValueError("limit must be a whole number of at least 1")
    if not isinstance(offset, int) or isinstance(offset, bool) or offset < 0:
        raise ValueError("offset must be a whole number of at least 0")
    kept = listing_filter(listings, state, property_type, source_name, min_price, max_price)
    ordered = kept.select(*LISTING_DETAIL_COLUMNS).orderBy(F.desc_nulls_last("price"), F.asc("id"))
    page = ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
    return page.withColumn("price_band", price_band(F.col("price")))


# Units that shorten whole amounts in file names, largest first.
AMOUNT_UNITS = {"m": 1_000_000, "k": 1_000}


def amount_label(amount: Column) -> Column:
    """Part of a file name for a price bound: 3m, 2500k, 999_5, or any when NULL."""
    exact = amount.cast("decimal(30,10)")
    whole = [F.when(exact % size == 0, F.concat((exact / size).cast("bigint").cast("string"), F.lit(unit)))
             for unit, size in AMOUNT_UNITS.items()]
    digits = F.regexp_extract(F.format_string("%.10f", amount.cast("double")), r"^(\d+\.\d+?)0*$", 1)
    return (F.when(exact.isNull(), F.lit("any")).when(exact == 0, F.lit("0_0"))
            .otherwise(F.coalesce(*whole, F.translate(digits, ".", "_"))))


def report_stem(state: Column, min_price: Column, max_price: Column) -> Column:
    """File stem of a market report.  Accents of the state are folded by compatibility decomposition."""
    place = F.when(F.coalesce(state, F.lit("")) == "", F.lit("all_states")).otherwise(slug_ascii(fold_ascii(state)))
    return F.concat_ws("_", F.lit("market_dashboard"), place, amount_label(min_price), amount_label(max_price))


def report_slugs(listings: DataFrame, min_price: float | None = None, max_price: float | None = None) -> DataFrame:
    """The report file stem of every state present, made on the distinct states only."""
    bounds = [F.lit(bound).cast("double") for bound in (min_price, max_price)]
    return listings.select("state").distinct().select("state", report_stem(F.col("state"), *bounds).alias("stem")).orderBy("state")
