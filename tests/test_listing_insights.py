"""Price histories and the municipality map on small tables made up here."""

import json
from datetime import datetime

from tejado.operators import insights
from tejado.plans import insight_jobs
from tejado.schemas import LISTING_FIELDS


def test_price_history_takes_the_last_row_of_each_load(spark):
    stored = spark.createDataFrame([(1, "a", "x", 90), (2, "a", "x", 100)],
                                   "id long, source_name string, listing_id string, price int")
    stored = stored.withColumn("price", stored.price.cast("decimal(18,2)"))
    rows = [(1, 1, "a", "x", "70"), (2, 1, "a", "x", "80"), (3, 2, "a", "", "5"), (4, 3, "a", "x", "0"),
            (5, 4, "a", "x", "10"), (6, 4, "b", "x", "many")]
    batch = spark.createDataFrame(
        [(seq, load, *[{"source_name": s, "listing_id": i, "price": p}.get(c, "") for c in LISTING_FIELDS])
         for seq, load, s, i, p in rows],
        "row_seq long, batch_id int, " + ", ".join(f"{c} string" for c in LISTING_FIELDS))
    history = insights.price_history(stored, batch, datetime(2026, 1, 1)).orderBy("listing_id", "seq").collect()
    assert [(r.listing_id, r.seq, r.batch_id, r.price, r.previous_price, r.change_pct) for r in history] == [
        ("", 1, 2, 5, None, None), ("x", 1, None, 100, None, None), ("x", 2, 1, 80, 100, -20.0),
        ("x", 3, 3, 0, 80, -100.0), ("x", 4, 4, 10, 0, None)]


def test_municipality_map_is_one_collection(spark, tmp_path):
    rows = [("S", "M", 10.0, 20.0), ("S", "M", 0.0, 0.0), ("S", "M", 12.0, None), (None, "N", None, None),
            ("S", "", 1.0, 1.0), ("S", "M", 20.0, 40.0)]
    spark.createDataFrame(rows, "state string, municipality string, latitude double, longitude double") \
        .write.parquet(f"{tmp_path}/listings.parquet")
    found = insight_jobs.municipality_geojson_job(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r.municipality, r.latitude, r.longitude, r.listings) for r in found) == [
        ("M", 15.0, 30.0, 4), ("N", None, None, 1)]
    with open(f"{tmp_path}/out/municipalities.geojson", encoding="utf-8") as file:
        collection = json.load(file)
    lines = collection["features"]
    assert collection["type"] == "FeatureCollection" and len(lines) == 2 and all(f["type"] == "Feature" for f in lines)
    features = {f["properties"]["municipality"]: f for f in lines}
    assert features["M"]["geometry"] == {"type": "Point", "coordinates": [30.0, 15.0]}
    assert features["N"]["geometry"] is None and features["N"]["properties"]["state"] is None
