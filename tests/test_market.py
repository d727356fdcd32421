from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tejado.operators import market
from tejado.plans import market_jobs

ORACLE_JOBS = {
    "source_summary": market_jobs.source_summary_job,
    "city_metrics": market_jobs.city_metrics_job,
    "property_type_metrics": market_jobs.property_type_metrics_job,
    "state_price_band_metrics": market_jobs.state_price_band_job,
    "listing_summary": market_jobs.listing_summary_job,
    "listing_facets": market_jobs.listing_facets_job,
    "listing_mix": market_jobs.listing_mix_job,
    "priority_score": market_jobs.priority_score_job,
    "priority_top5": market_jobs.priority_top5_job,
}

LISTING_DDL = ("id bigint, listing_id string, source_name string, price decimal(18,2), property_type string, "
               "state string, municipality string, listing_status string, legal_status string")


def listings(spark, rows):
    from tejado.schemas import LISTING_COLUMNS, LISTING_TYPES, ddl

    short = spark.createDataFrame(rows, LISTING_DDL)
    extra = [F.lit(None).cast(LISTING_TYPES.get(c, "string")).alias(c) for c in LISTING_COLUMNS if c not in short.columns]
    full = short.select("*", *extra)
    return full.select(*LISTING_COLUMNS)


def test_ten_sample_listings(spark):
    # Ten listings modelled on the shipped sample feeds (values made up for the test).
    rows = [
        (1, "MX-001", "Inmuebles24", Decimal("6500000"), "apartment", "CDMX", "Cuauhtémoc", "active", "manual_review"),
        (2, "MX-002", "Lamudi Mexico", Decimal("9800000"), "house", "CDMX", "Cuauhtémoc", "active", "manual_review"),
        (3, "MX-003", "Propiedades.com", Decimal("4200000"), "apartment", "CDMX", "Benito Juárez", "active", "manual_review"),
        (4, "MX-004", "Casas y Terrenos", Decimal("2550000"), "lot", "Edomex", "Tlalnepantla", "active", "manual_review"),
        (5, "MX-005", "iCasas.mx", Decimal("14500000"), "penthouse", "CDMX", "Miguel Hidalgo", "active", "manual_review"),
        (6, "MX-006", "Mitula Mexico", Decimal("3850000"), "loft", "CDMX", "Benito Juárez", "active", "manual_review"),
        (7, "MX-007", "Mercado Libre Inmuebles", Decimal("6300000"), "house", "CDMX", "Álvaro Obregón", "active", "manual_review"),
        (8, "MX-008", "Vive Anuncios", Decimal("7100000"), "apartment", "CDMX", "Cuajimalpa", "active", "manual_review"),
        (9, "MX-GOV-101", "Public Registry MX", Decimal("4700000"), "apartment", "CDMX", "Tlalpan", "active", "approved_public_record"),
        (10, "MX-GOV-102", "Public Registry MX", Decimal("8600000"), "house", "Edomex", "Naucalpan", "active", "approved_public_record"),
    ]
    df = listings(spark, rows)
    summary = market.source_summary(df).collect()
    assert len(summary) == 9 and summary[0].source_name == "Public Registry MX"
    assert summary[0].avg_price == Decimal("6650000.00") and summary[-1].source_name == "iCasas.mx"
    city = market.city_metrics(df).collect()
    assert (city[0].municipality, city[0].total_listings, city[0].avg_price) == ("Benito Juárez", 2, Decimal("4025000.00"))
    assert (city[1].municipality, city[1].avg_price) == ("Cuauhtémoc", Decimal("8150000.00"))
    types = market.property_type_metrics(df).collect()
    assert [(r.property_type, r.total_listings) for r in types[:2]] == [("apartment", 4), ("house", 3)]
    assert types[1].avg_price == Decimal("8233333.33")
    bands = [(r.state, r.price_band, r.total_listings) for r in market.state_price_band_metrics(df).collect()]
    assert bands == [("CDMX", "10M-20M", 1), ("CDMX", "2M-5M", 3), ("CDMX", "5M-10M", 4),
                     ("Edomex", "2M-5M", 1), ("Edomex", "5M-10M", 1)]
    s = market.listing_summary(df).collect()[0]
    assert (s.total_count, s.legal_review_count, s.median_price) == (10, 8, 6400000.0)
    scores = {r.id: r.score for r in market.priority_score(df).collect()}
    assert [scores[i] for i in range(1, 11)] == [83, 70, 80, 67, 63, 73, 87, 79, 84, 86]
    top = market.priority_top5(df).collect()
    assert [r.id for r in top] == [7, 10, 9, 1, 3] and {r.max_score for r in top} == {87}


def test_score_edges(spark):
    # A listing with no price scores its price part as 50; unknown sources weigh 10.
    rows = [(1, "a", "Nowhere", None, "x", "", "m", "sold", ""),
            (2, "b", "Nowhere", Decimal("0"), "x", " S ", "m", " active", "clear")]
    scores = {r.id: r.score for r in market.priority_score(listings(spark, rows)).collect()}
    # 50 + 10 + 5 + 0 + 0 = 65 -> 45.32 -> 45; all prices 0 -> mean 0 -> 50 + 10 + 5 + 10 + 5 = 80 -> 55.77 -> 56
    assert scores == {1: 45, 2: 56}
    # A sum of 71 is exactly 49.5 and rounds half up to 50: 50 + 6 + 15 + 0 + 0.
    one = [(1, "c", "Lamudi Mexico", None, "x", "", "m", "active", "")]
    assert market.priority_score(listings(spark, one)).collect()[0].score == 50


def test_market_filter_refusals(spark):
    df = listings(spark, [(1, "a", "s", Decimal("1"), "x", "S", "m", "active", "")])
    for kwargs in ({"state": "  "}, {"min_price": -1}, {"max_price": float("inf")}, {"min_price": 5, "max_price": 1}):
        with pytest.raises(ValueError):
            market.city_metrics(df, **kwargs)


def test_price_bounds(spark):
    rows = [(i, str(i), "s", p, "x", "S", "m", "active", "") for i, p in
            enumerate([None, Decimal("0"), Decimal("2000000"), Decimal("5000000"), Decimal("9999999.99"),
                       Decimal("20000000")])]
    df = listings(spark, rows)
    bands = {r.id: r.price_band for r in market.listing_page(df, limit=10).collect()}
    assert bands == {0: "20M+", 1: "<2M", 2: "2M-5M", 3: "5M-10M", 4: "5M-10M", 5: "20M+"}
    # Closed range in the market filter, half-open in the dashboard filter when both bounds are set.
    assert market.city_metrics(df, min_price=2000000, max_price=5000000).collect()[0].total_listings == 2
    assert market.listing_summary(df, min_price=2000000, max_price=5000000).collect()[0].total_count == 1
    assert market.listing_summary(df, max_price=5000000).collect()[0].total_count == 3
    # Pages tile the ordered rows.
    ids = [r.id for off in range(0, 6, 4) for r in market.listing_page(df, limit=4, offset=off).collect()]
    assert ids == [5, 4, 3, 2, 1, 0]
    with pytest.raises(ValueError):
        market.listing_page(df, limit=0)


def test_report_slugs(spark):
    rows = [(1, "a", "s", Decimal("1"), "x", "Río Verde", "m", "active", ""),
            (2, "b", "s", Decimal("1"), "x", "", "m", "active", ""),
            (3, "c", "s", Decimal("1"), "x", "¡!", "m", "active", "")]
    got = {r.state: r.stem for r in market.report_slugs(listings(spark, rows), 3_000_000, 15_000_000).collect()}
    assert got == {"Río Verde": "market_dashboard_rio_verde_3m_15m", "": "market_dashboard_all_states_3m_15m",
                   "¡!": "market_dashboard_all_3m_15m"}
    amounts = spark.createDataFrame([(999.5,), (0.0,), (2_500_000.0,), (1_234_567.25,), (None,)], "a double")
    assert [r[0] for r in amounts.select(market.amount_label(F.col("a"))).collect()] == [
        "999_5", "0_0", "2500k", "1234567_25", "any"]


def test_facets_and_mix(spark):
    rows = [(1, "a", "S1", Decimal("10"), None, "", "m", "active", ""),
            (2, "b", "S1", None, "house", "X", "m", "active", ""),
            (3, "c", "S2", Decimal("20"), "house", "X", "m", "active", "")]
    df = listings(spark, rows)
    facets = [(r.facet, r.value) for r in market.listing_facets(df).collect()]
    assert ("state", "") in facets and ("property_type", None) not in facets and len(facets) == 5
    mix = {(r.dimension, r.value): (r.listings, r.avg_price) for r in market.listing_mix(df).collect()}
    assert mix == {("source_name", "S1"): (2, 10.0), ("source_name", "S2"): (1, 20.0),
                   ("property_type", None): (1, 10.0), ("property_type", "house"): (2, 20.0)}
    with pytest.raises(ValueError):
        market.listing_facets(df, columns=("price",))
