"""Edges of parsing, intents, topic clusters and places without a name."""

from decimal import Decimal
from tejado.operators import insights, topics


POST = "id long, content_id string, title string, content string, extracted_keywords array<string>, transaction_context string"


def test_intents_need_whole_words(spark):
    rows = [(1, "a", "Cambiar la ventana", "", [], None), (2, "b", "En venta", "", [], None), (3, "c", "Hola", "", None, "")]
    got = {r.id: r.intent for r in topics.intent_classification(spark.createDataFrame(rows, POST)).collect()}
    assert got == {1: None, 2: "sell", 3: None}


def test_every_post_is_in_a_topic_row(spark):
    rows = [(i, str(i), "", "", [f"topic{i % 6}"], None) for i in range(60)]
    rows += [(100, "x", "", "", ["rare"], None), (101, "y", "", "", [], None), (102, "z", "", "", None, None)]
    got = topics.topic_clusters(spark.createDataFrame(rows, POST)).collect()
    assert sum(r.mentions for r in got) == 63
    assert [(r.mentions, r.top_keywords) for r in got if r.cluster_id == -1] == [(2, [])]


def test_places_without_a_name_keep_their_group(spark):
    rows = [(1, None, "m", Decimal(100), Decimal(10), "MXN"), (2, None, "m", Decimal(300), Decimal(10), "MXN")]
    listings = spark.createDataFrame(rows, "id long, state string, municipality string, price decimal(18,2), "
                                           "square_meters decimal(12,2), currency string")
    assert [(r.state, r.listings, float(r.median_ppm2)) for r in insights.price_per_m2(listings).collect()] == [(None, 2, 20.0)]
